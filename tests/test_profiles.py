"""Profiles of small invented tables: empty ones, other stored orders, text that only looks like a number."""

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators import profiling, silver
from ledgerlens.plans import profile, star
from ledgerlens.schemas import RAW_SCHEMAS, RAW_TABLES
from ledgerlens.sources.raw import read_raw
from tests.conftest import scale_dir


def test_empty_tables_keep_their_rows(spark):
    tables = {"loan": spark.createDataFrame([], RAW_SCHEMAS["loan"]), "card": spark.createDataFrame([(1, None, "gold", None)], RAW_SCHEMAS["card"])}
    described = {(r.table_name, r.column_name): (r.n, r.mean, r.std, r["median"]) for r in profiling.numeric_describe(tables).collect()}
    loan = {("loan", c): (0, None, None, None) for c in ("loan_id", "account_id", "date", "amount", "duration", "payments")}
    assert described == loan | {("card", "card_id"): (1, 1, None, 1), ("card", "disp_id"): (0, None, None, None)}
    for profiled in (profiling.table_profile(tables), profiling.approx_table_profile(tables)):
        rows = {(r[0], r[1]): tuple(r)[4:] for r in profiled.collect()}
        assert rows["loan", "amount"] == (0, 7, 0, 0) and rows["card", "type"] == (1, 4, 0, 1) and rows["card", "issued"] == (1, 4, 1, 0)
    assert profiling.low_cardinality_scan(tables).collect() == []


def test_positions_are_the_stored_ones(spark, tmp_path):
    for name in RAW_TABLES:
        table = read_raw(spark, scale_dir("odd"), name)
        table.select(*reversed(table.columns)).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (profile.table_profile, profile.approx_table_profile):
        found = {r.column_name: (r.position, r.data_type) for r in job(spark, str(tmp_path)).where("table_name = 'card'").collect()}
        assert found == {"issued": (1, "string"), "type": (2, "string"), "disp_id": (3, "bigint"), "card_id": (4, "bigint")}


def test_text_that_only_looks_like_a_number(spark):
    texts = ["NaN", "1.5f", "Infinity", "2d", "?", None, "", " 1.5 ", "-3", "0"]
    rows = [(i, "a", "b", 1, 1, 1, 1, 1, 1, 1.0, 1, t, 1.0, 1, t, 1) for i, t in enumerate(texts)]
    district = spark.createDataFrame(rows, RAW_SCHEMAS["district"])
    clean = silver.silver_district(district).orderBy("district_id").collect()
    assert [r.unemployment_95 for r in clean] == [None] * 7 + [1.5, -3, 0]
    assert [r.crimes_95 for r in clean] == [None] * 8 + [-3, 0]
    assert {r.A1 for r in profiling.non_numeric_rows(district, ["A12"]).collect()} == set(range(7))


def test_recent_reports_go_by_the_earliest_delivery(spark, tmp_path):
    """An invented transfer first delivered with a date in May doesn't count in the last months of the year."""
    row = lambda t, day, bank, hour: (t, 1, day, "VYDAJ", "PREVOD NA UCET", Decimal(7), Decimal(1), None, bank, 5, dt.datetime(1999, 1, 1, hour))
    trans = [row(1, 980505, "AB", 1), row(1, 981105, "AB", 2), row(2, 981106, "CD", 1), row(2, 980506, "CD", 2), row(3, 981107, "EF", 1)]
    for name, rows in {"trans": trans, "bank_account": [(1, 1, None, 930101)], "disp": [(1, 1, 1, "OWNER")]}.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    shift = {r[0] for r in star.counterparty_bank_shift(spark, str(tmp_path)).collect()}
    assert shift == {"AB", "CD", "EF"}
    recent = star._recent_postings(star._model(spark, str(tmp_path)), ["date", "bank"], 3)
    assert {r.bank for r in recent.collect()} == {"CD", "EF"}
    assert recent.where(F.col("trans_date") < "1998-09-01").isEmpty()


def test_columns_of_unique_values_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(profiling, "TASK_VALUES", 500, raising=False)
    tables = {"t": spark.range(4000).select("id", (F.col("id") % 3).alias("kind"))}
    assert {r.column_name: (r.n_rows, r.n_distinct) for r in profiling.table_profile(tables).collect()} == {"id": (4000, 4000), "kind": (4000, 3)}
    in_task = profiling.cell_counts(tables).groupBy(F.spark_partition_id()).count()
    assert in_task.agg(F.max("count")).first()[0] < 1500


def test_columns_with_far_more_values_are_not_counted(spark):
    tables = {"t": spark.range(4000).select("id", (F.col("id") % 12).alias("kind"), (F.col("id") % 13).alias("other"))}
    counted = profiling.cell_counts(tables, max_distinct=12)
    assert {r.column_no for r in counted.select("column_no").distinct().collect()} == {1, 2}
    assert {r.column_name for r in profiling.low_cardinality_scan(tables).collect()} == {"kind"}


def test_no_task_reads_all_values_of_a_column(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        described = profiling.numeric_describe({"t": spark.range(1000).select("id")})
        plan = described._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    by_column = r"hashpartitioning\(_g#\d+, \d+\)[^\n]*\n(?:[^\n]*(?:Filter|Project|ColumnarToRow)[^\n]*\n)*[^\n]*FileScan"
    assert "FileScan" in plan and not re.search(by_column, plan)


def test_values_are_counted_without_column_names(spark, monkeypatch):
    counted, count = [], profiling.ranged_value_counts
    monkeypatch.setattr(profiling, "ranged_value_counts", lambda df, *rest: counted.append(df) or count(df, *rest))
    tables = {"a": spark.createDataFrame([(1, 2.5, "x"), (None, 4.5, None), (3, None, "y")], "n int, d double, s string"),
              "b": spark.createDataFrame([], "n bigint"), "c": spark.createDataFrame([("z",)], "s string")}
    got = {(r.table_name, r.column_name): (r.n, r.mean, r["min"], r["median"], r["max"]) for r in profiling.numeric_describe(tables).collect()}
    assert got == {("a", "n"): (2, 2.0, 1.0, 2.0, 3.0), ("a", "d"): (2, 3.5, 2.5, 3.5, 4.5), ("b", "n"): (0, None, None, None, None)}
    assert [kind for _, kind in counted[0].dtypes] == ["int", "double"]


def test_only_ranges_with_a_quartile_are_sorted(spark):
    rows = [(None if i % 2 else "a", float(i // 2)) for i in range(82)] + [("b", None), ("c", 5.0)]
    counted = profiling.ranged_value_counts(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", 9)
    picked = profiling.quantiles_from_counts(counted)
    assert {r._g.g: r._q for r in picked.collect()} == {None: [10, 20, 30], "a": [10, 20, 30], "c": [5, 5, 5]}
    plan = picked._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan[plan.index(" AS _cum"):]
