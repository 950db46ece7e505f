"""Builds on storage, resume after a stop, load checks and delimited text."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import build, profile, star
from ledgerlens.schemas import RAW_SCHEMAS
from ledgerlens.sources import layers
from ledgerlens.sources.delimited import detect_separator, scan_delimited, write_delimited
from ledgerlens.sources.raw import MissingTablesError, load_raw, read_raw
from tests.conftest import scale_dir, spark_rows

SF = "sf0.001"


def _copy_raw(tmp_path, names):
    folder = tmp_path / "raw"
    folder.mkdir()
    for n in names:
        src = os.path.join(scale_dir(SF), f"{n}.parquet")
        shutil.copyfile(src, folder / f"{n}.parquet")
    return str(folder)


def test_missing_tables_named_together(spark, tmp_path):
    folder = _copy_raw(tmp_path, ["district", "client"])
    with pytest.raises(MissingTablesError) as err:
        load_raw(spark, folder, ["district", "bank_account", "client", "trans"])
    assert err.value.missing == ["bank_account", "trans"]


def test_build_silver_rerun_is_identical(spark):
    first = sorted(spark_rows(build.build_silver(spark, scale_dir(SF))))
    again = sorted(spark_rows(build.build_silver(spark, scale_dir(SF))))
    assert first == again
    assert [r[0] for r in first] == sorted(build.SILVER_TABLES)
    assert dict(first)["silver_trans"] == star.silver_trans(spark, scale_dir(SF)).count()


def test_build_gold_counts(spark):
    got = dict(spark_rows(build.build_gold(spark, scale_dir(SF))))
    assert set(got) == set(build.GOLD_TABLES)
    assert got["dim_date"] == 2191
    assert got["fact_account_monthly"] == star.fact_account_monthly(spark, scale_dir(SF)).count()


def test_refresh_resumes_after_stop(spark, tmp_path):
    folder = _copy_raw(tmp_path, ["district", "bank_account", "disp", "client", "trans"])
    out = build.output_dir(spark, folder)
    raw = load_raw(spark, folder, build.MODEL_TABLES)
    fp = build.fingerprint(folder, signature=build.input_signature(raw))
    # A run that stopped after two silver tables.
    model_tables = build.LedgerModel(spark, raw).silver_tables()
    layers.write_layer(spark, {k: model_tables[k] for k in ["silver_account", "silver_disp"]}, f"{out}/silver", fp)
    resumed = sorted(spark_rows(build.ledger_refresh(spark, folder)))
    uninterrupted = sorted(spark_rows(star.risk_segment_summary(spark, folder)))
    assert resumed == uninterrupted
    assert sorted(spark_rows(build.ledger_refresh(spark, folder))) == resumed
    written = layers.read_table(spark, f"{out}/gold", "dim_account")
    assert written.count() == written.select("account_id").distinct().count()


def test_stopped_rewrite_of_a_finished_table_is_repeated(spark, tmp_path):
    layer, numbers = str(tmp_path / "layer"), spark.range(5)
    layers.write_layer(spark, {"numbers": numbers}, layer, "a")
    stopped = numbers.select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        layers.write_layer(spark, {"numbers": stopped}, layer, "a")
    assert layers.write_layer(spark, {"numbers": numbers}, layer, "a", resume=True) == [("numbers", 5)]
    assert layers.read_table(spark, layer, "numbers").count() == 5


def test_stopped_replacement_of_partitions_is_finished(spark, tmp_path):
    table = tmp_path / "table"
    spark.range(8).selectExpr("id", "id % 2 AS half", "'old' AS state").write.partitionBy("half").parquet(str(table))

    def renewed():
        old = spark.read.parquet(str(table)).where("half = 1 and id > 1")
        return old.unionByName(spark.createDataFrame([(1, 1, "new")], "id long, half long, state string"))

    layers.replace_partitions(spark, renewed, str(table), "half", "first")
    expected = sorted(spark_rows(spark.read.parquet(str(table)).select("id", "half", "state")))
    assert len(expected) == 8 and (1, 1, "new") in expected
    # As if the run had stopped after it removed the old partition and before it wrote the new one.
    shutil.rmtree(table / "half=1")
    layers.replace_partitions(spark, renewed, str(table), "half", "first")
    assert sorted(spark_rows(spark.read.parquet(str(table)).select("id", "half", "state"))) == expected


def test_catalog_lists_columns_as_stored(spark, tmp_path):
    folder = _copy_raw(tmp_path, [n for n in RAW_SCHEMAS if n != "card"])
    # A made-up card file with columns in another order and one more.
    spark.sql("SELECT '981107' AS issued, 'gold' AS type, 1L AS card_id, 2L AS disp_id, 3 AS extra").write.parquet(f"{folder}/card.parquet")
    assert dict(spark_rows(profile.column_catalog(spark, folder)))["card"] == "issued, type, card_id, disp_id, extra"


def test_load_check_reports_mismatch(spark):
    rows = {r.table_name: r for r in build.raw_load_check(spark, scale_dir(SF), {"district": 77, "trans": 1}).collect()}
    assert rows["district"].matches is True
    assert rows["trans"].matches is False
    assert rows["card"].expected_rows is None and rows["card"].matches is None


def test_separator_detection():
    assert detect_separator("a;b;c") == ";"
    assert detect_separator("a,b,c") == ","
    assert detect_separator("a\tb\tc") == "\t"
    with pytest.raises(ValueError):
        detect_separator("abc")


def test_delimited_round_trip(spark, tmp_path):
    trans = read_raw(spark, scale_dir("odd"), "trans")
    path = str(tmp_path / "trans_text")
    write_delimited(trans, path, sep=";")
    back = scan_delimited(spark, path, RAW_SCHEMAS["trans"])
    expected = trans.withColumn("k_symbol", F.nullif("k_symbol", F.lit("")))
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_delimited_bad_value_fails(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("account_id;district_id;frequency;date\n1;2;POPLATEK MESICNE;930101\nx;2;POPLATEK TYDNE;930101\n")
    with pytest.raises(Exception):
        scan_delimited(spark, str(path), RAW_SCHEMAS["bank_account"]).collect()


def test_changed_input_is_rebuilt(spark, tmp_path):
    folder = _copy_raw(tmp_path, ["district", "bank_account", "disp", "client", "trans"])
    first = dict(spark_rows(build.build_gold(spark, folder)))
    # A new delivery lands in the same place: the ledger file now holds its first 100 rows.
    small = tmp_path / "trans_small"
    read_raw(spark, folder, "trans").orderBy("trans_id").limit(100).coalesce(1).write.parquet(str(small))
    shutil.copyfile(next(small.glob("*.parquet")), os.path.join(folder, "trans.parquet"))
    build.ledger_refresh(spark, folder).collect()
    gold_dir = f"{build.output_dir(spark, folder)}/gold"
    assert layers.read_table(spark, gold_dir, "fact_transaction").count() < first["fact_transaction"]


def test_reports_over_the_stored_star(spark):
    build.build_gold(spark, scale_dir(SF))
    stored = build.LedgerModel.from_storage(spark, build.output_dir(spark, scale_dir(SF)))
    from ledgerlens.operators import reports
    got = sorted(spark_rows(reports.risk_by_tier(stored.dim_account)))
    assert got == sorted(spark_rows(star.risk_by_tier(spark, scale_dir(SF))))
    assert stored.fact_account_monthly.count() == star.fact_account_monthly(spark, scale_dir(SF)).count()


def test_delimited_types_inferred_without_schema(spark, tmp_path):
    # A made-up two-row delivery.
    path = tmp_path / "loans.tsv"
    path.write_text("loan_id\tamount\tstatus\n1\t10.5\tA\n2\t20\tB\n")
    df = scan_delimited(spark, str(path))
    assert dict(df.dtypes) == {"loan_id": "int", "amount": "double", "status": "string"}


def test_sql_over_raw_runs_each_statement(spark):
    from ledgerlens.plans import adhoc
    results = adhoc.run_statements(spark, scale_dir(SF), [
        "SELECT COUNT(*) AS n FROM bronze_trans",
        "SELECT type, COUNT(*) AS n FROM bronze_disp GROUP BY type"])
    assert results[0].first().n == read_raw(spark, scale_dir(SF), "trans").count()
    assert {r.type for r in results[1].collect()} <= {"OWNER", "DISPONENT"}
    last = adhoc.sql_over_raw(spark, scale_dir(SF), ["SELECT 1 AS one", "SELECT COUNT(*) AS n FROM bronze_loan"])
    assert last.columns == ["n"]


def test_build_silver_fails_before_writing_when_inputs_are_missing(spark, tmp_path):
    folder = _copy_raw(tmp_path, ["district", "client", "trans"])
    with pytest.raises(MissingTablesError) as err:
        build.build_silver(spark, folder)
    assert err.value.missing == ["bank_account", "disp"]
    out = f"{build.output_dir(spark, folder)}/silver"
    assert layers.scan_layer(spark, out, build.SILVER_TABLES, required=False) == {}
