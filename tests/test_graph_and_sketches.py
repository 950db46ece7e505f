"""Client groups against a brute-force union-find; sketches within their promised error."""

import math

import pandas as pd

from ledgerlens.operators import graph, profiling
from ledgerlens.plans import profile
from ledgerlens.schemas import RAW_SCHEMAS
from tests.conftest import scale_dir


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, a in pairs:
        ra, rb = find(("c", c)), find(("a", a))
        if ra != rb:
            parent[ra] = rb
    comps = {}
    for c, a in pairs:
        comps.setdefault(find(("a", a)), (set(), set()))
        comps[find(("a", a))][0].add(a)
        comps[find(("a", a))][1].add(c)
    return {c: (min(accs), len(accs), len(cls)) for accs, cls in comps.values() for c in cls}


def test_chains_and_repeats(spark):
    # A chain c1-a1-c2-a2-c3-a3, a repeated link, and a lone pair.
    rows = [(1, 1, 10, "OWNER"), (2, 2, 10, "DISPONENT"), (3, 2, 20, "OWNER"), (4, 3, 20, "DISPONENT"),
            (5, 3, 30, "OWNER"), (6, 3, 30, "OWNER"), (7, 9, 90, "OWNER")]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["disp"])
    got = {r.client_id: (r.group_id, r.n_accounts, r.n_clients) for r in graph.shared_account_groups(df).collect()}
    assert got == {1: (10, 3, 3), 2: (10, 3, 3), 3: (10, 3, 3), 9: (90, 1, 1)}


def test_chain_of_a_thousand_accounts_is_one_group(spark):
    # Client i shares account i with client i + 1.
    rows = [(2 * i + j, i + j, i, "OWNER") for i in range(1000) for j in (0, 1)]
    got = graph.shared_account_groups(spark.createDataFrame(rows, RAW_SCHEMAS["disp"])).collect()
    assert len(got) == 1001 and {(r.group_id, r.n_accounts, r.n_clients) for r in got} == {(0, 1000, 1001)}


def test_groups_match_union_find(spark):
    disp = pd.read_parquet(f"{scale_dir('odd')}/disp.parquet")
    got = {r.client_id: (r.group_id, r.n_accounts, r.n_clients)
           for r in profile.shared_account_groups(spark, scale_dir("odd")).collect()}
    assert got == _components(list(zip(disp.client_id, disp.account_id)))


def test_amount_quantiles_within_rank_error(spark):
    q = profile.approx_amount_quantiles(spark, scale_dir("sf0.01")).toPandas()
    trans = pd.read_parquet(f"{scale_dir('sf0.01')}/trans.parquet")
    for _, r in q.iterrows():
        vals = trans[trans.type == r["type"]]["amount"].dropna().astype(float).sort_values().values
        n = len(vals)
        assert n == r["n"]
        for p in profiling.AMOUNT_PERCENTILES:
            v = float(r[f"p{int(round(p * 100)):02d}"])
            lo, hi = (vals < v).sum() + 1, (vals <= v).sum()
            assert hi >= lo, "value not in the group"
            assert lo - 0.01 * n <= math.ceil(p * n) <= hi + 0.01 * n


def test_approx_profile_within_five_percent(spark):
    exact = {(r.table_name, r.column_name): r for r in profile.table_profile(spark, scale_dir("sf0.01")).collect()}
    for r in profile.approx_table_profile(spark, scale_dir("sf0.01")).collect():
        e = exact[(r.table_name, r.column_name)]
        assert (r.n_rows, r.n_null, r.position, r.data_type) == (e.n_rows, e.n_null, e.position, e.data_type)
        assert abs(r.n_distinct_approx - e.n_distinct) <= 0.05 * e.n_distinct


def test_exact_quantiles_against_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    # Invented values: one group dominated by a single repeated value, one small group, one NULL group.
    values = [("hot", 5.0)] * 3000 + [("hot", float(x)) for x in rng.integers(0, 1000, 500)]
    values += [("small", 1.0), ("small", 2.0), ("small", 3.0), ("small", 10.0), (None, 4.0), ("one", 2.5)]
    df = spark.createDataFrame(values, "g string, v double")
    for parts in (1, 3, 16):
        got = {r._g.g: r._q for r in profiling.exact_quantiles(df, ["g"], "v", (0.25, 0.5, 0.75), parts).collect()}
        for g in {"hot", "small", None, "one"}:
            vals = np.array([v for k, v in values if k == g])
            assert np.allclose(got[g], np.quantile(vals, [0.25, 0.5, 0.75])), (g, parts)


def test_numeric_describe_against_pandas(spark):
    got = {(r.table_name, r.column_name): r for r in profile.numeric_describe(spark, scale_dir("odd")).collect()}
    for table in ["trans", "loan", "district"]:
        pdf = pd.read_parquet(f"{scale_dir('odd')}/{table}.parquet")
        for col in pdf.columns:
            s = pd.to_numeric(pdf[col], errors="coerce") if pdf[col].dtype == object else pdf[col]
            if (table, col) not in got:
                continue
            s = s.dropna().astype(float)
            r = got[(table, col)]
            assert r.n == len(s)
            assert math.isclose(r.median, s.quantile(0.5), rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(r.q25, s.quantile(0.25), rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(r.q75, s.quantile(0.75), rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(r.mean, s.mean(), rel_tol=1e-9)
