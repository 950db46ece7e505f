"""Merging a delivery and refreshing the snapshot equal a full rebuild, and are idempotent."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators import silver
from ledgerlens.plans.incremental import merge_postings, read_snapshot, refresh_snapshot, write_snapshot
from ledgerlens.plans.model import LedgerModel
from ledgerlens.schemas import MODEL_TABLES, RAW_SCHEMAS
from ledgerlens.sources.raw import load_raw
from tests.conftest import scale_dir


def _split(trans, cutoff="1998-07-01 00:00:00"):
    t = F.lit(cutoff).cast("timestamp_ntz")
    return trans.where(F.col("ingested_at") < t), trans.where(F.col("ingested_at") >= t)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_equals_full_and_is_idempotent(spark, tmp_path):
    raw = load_raw(spark, scale_dir("odd"), ["trans"])
    before, after = _split(raw["trans"])
    target = str(tmp_path / "silver_trans")
    silver.silver_trans(before).write.parquet(target)
    merged = merge_postings(spark, target, after)
    assert _same(merged, silver.silver_trans(raw["trans"]))
    assert _same(merge_postings(spark, target, after), silver.silver_trans(raw["trans"]))


def test_snapshot_refresh_equals_rebuild(spark, tmp_path):
    raw = load_raw(spark, scale_dir("sf0.01"), MODEL_TABLES)
    before, after = _split(raw["trans"])
    early = LedgerModel(spark, {**raw, "trans": before})
    snap = str(tmp_path / "snapshot")
    write_snapshot(early.fact_account_monthly, snap)
    silver.silver_trans(before).write.parquet(str(tmp_path / "ledger"))
    known = spark.read.parquet(str(tmp_path / "ledger"))
    read_snapshot(spark, snap).write.parquet(str(tmp_path / "before"))
    untouched_before = spark.read.parquet(str(tmp_path / "before"))
    refreshed = refresh_snapshot(spark, snap, known, after, early.silver_disp, early.silver_account)
    full = LedgerModel(spark, raw).fact_account_monthly
    assert _same(refreshed, full)
    affected = silver.silver_trans(after).join(known, "trans_id", "left_anti").select("account_id").distinct()
    kept = untouched_before.join(affected, "account_id", "left_anti")
    assert _same(refreshed.join(affected, "account_id", "left_anti"), kept)


def test_refresh_reads_a_delivery_once(spark, tmp_path):
    # Postings, accounts and owners made up for this test.
    posting = lambda i, date: (i, i % 5, date, "PRIJEM", "VKLAD", Decimal(10), Decimal(10), None, None, None, dt.datetime(1998, 1, 1))
    trans = lambda rows: spark.createDataFrame(rows, RAW_SCHEMAS["trans"])
    raw = {"trans": trans([posting(i, 970101) for i in range(20)]),
           "bank_account": spark.createDataFrame([(i, 1, None, 960101) for i in range(5)], RAW_SCHEMAS["bank_account"]),
           "disp": spark.createDataFrame([(i, i, i, "OWNER") for i in range(5)], RAW_SCHEMAS["disp"])}
    early = LedgerModel(spark, raw)
    write_snapshot(early.fact_account_monthly, str(tmp_path / "snapshot"))
    early.silver_trans.write.parquet(str(tmp_path / "ledger"))
    read = spark.sparkContext.accumulator(0)

    def counted(account):
        read.add(1)
        return account

    delivery = trans([posting(i, 970201) for i in range(20, 50)]).withColumn("account_id", F.udf(counted, "long")("account_id"))
    refresh_snapshot(spark, str(tmp_path / "snapshot"), spark.read.parquet(str(tmp_path / "ledger")), delivery, early.silver_disp, early.silver_account)
    assert read.value == 30
