"""Vector operators on small invented rows, against brute force."""

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import vector_dedup, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, node long"


def vectors(spark, x):
    """Rows of ``x``, and some that take no part."""
    odd = [None, [0.0] * x.shape[1], [float("nan")] * x.shape[1], [1.0, None] * (x.shape[1] // 2), [1.0], []]
    rows = [(i, v, 0, 0) for i, v in enumerate([*x.astype(np.float32).tolist(), *odd])]
    return spark.createDataFrame(rows, SCHEMA)


def test_nearest_are_those_of_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 24)).astype(np.float32)
    x[100:130] = x[7]
    exact = x.astype(np.float64)
    rows = vector_search.nearest(vectors(spark, x), F.col("vec_id") % 20 == 0, k=20).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 1500, 20):
        score = exact @ exact[q]
        score[q] = -np.inf
        best = np.lexsort((np.arange(len(x)), -np.round(score, 9)))[:20]
        assert len(got[q]) == 20 and got[q] == sorted(got[q], key=lambda p: (-p[1], p[0]))
        assert all(abs(s - score[i]) < 1e-9 for i, s in got[q])
        hits += len({i for i, _ in got[q]} & set(best.tolist()))
    assert set(got) == set(range(0, 1500, 20)) and hits / (20 * len(got)) >= 0.9
    assert [i for i, _ in got[100]][:20] == [7, *range(101, 120)]  # equal scores: smaller ids first


def test_few_vectors_are_all_returned(spark):
    df = vectors(spark, np.eye(4))
    rows = vector_search.nearest(df, F.lit(True), k=20).collect()
    assert sorted((r.query_id, r.vec_id) for r in rows) == [(a, b) for a in range(4) for b in range(4) if a != b]
    assert vector_search.nearest(df.limit(0), F.lit(True)).count() == 0


def test_links_and_groups_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 150)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 40))
    x[200:300] = x[:100] + 0.35 * rng.normal(size=(100, 40))
    x[300:340] = x[0]
    x[340:350] = -3 * x[1]
    x = x.astype(np.float32)
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(x))
    for _ in range(len(x)):
        group = np.where(near, group, len(x)).min(axis=1)
    got = {r.vec_id: r for r in vector_dedup.link_vectors(vectors(spark, x)).collect()}
    assert len(got) == len(x) + 6
    assert [got[i].n_links for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(x))] == group.tolist()
    assert all((r.n_links, r.component_id, r.kept) == (0, i, True) for i, r in got.items() if i >= len(x))
    assert vector_dedup.link_vectors(vectors(spark, x).limit(0)).count() == 0
