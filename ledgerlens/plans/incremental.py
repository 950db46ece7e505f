"""Incremental maintenance: merge a ledger delivery, refresh the monthly snapshot.

Both jobs work on tables stored as Parquet folders and touch only what a delivery
changes, so their cost follows the delivery and the accounts it affects, not the
whole history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, LedgerConfig
from ledgerlens.operators import gold, ledger_days, silver
from ledgerlens.sources.layers import replace_partitions

SNAPSHOT_BUCKETS = 64


# ledger merge ---------------------------------------------------------------
def merge_postings(spark: SparkSession, ledger_dir: str, delivery: DataFrame,
                   config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merge raw delivery rows into the clean ledger stored at ``ledger_dir``, keyed on trans_id.

    A trans_id not yet in the ledger is cleaned and appended once; one already present
    is left as it is (copies of a trans_id agree). Only the ledger's trans_id column is
    read to find new postings, and a second merge of the same delivery appends nothing.
    """
    known = spark.read.parquet(ledger_dir).select("trans_id")
    fresh = silver.silver_trans(delivery, config).join(known, "trans_id", "left_anti")
    # Materialise the new rows before appending: the anti join reads the folder it appends to.
    staged = f"{ledger_dir.rstrip('/')}_staging/{uuid.uuid4().hex}"
    fresh.write.parquet(staged)
    spark.read.parquet(staged).write.mode("append").parquet(ledger_dir)
    return spark.read.parquet(ledger_dir)


# monthly snapshot refresh ---------------------------------------------------
def _bucket(col: str = "account_id", buckets: int = SNAPSHOT_BUCKETS):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def write_snapshot(df: DataFrame, snapshot_dir: str, buckets: int = SNAPSHOT_BUCKETS) -> None:
    """Store the monthly snapshot partitioned by a hash bucket of the account id."""
    df.withColumn("bucket", _bucket(buckets=buckets)).write.mode("overwrite").partitionBy("bucket").parquet(snapshot_dir)


def read_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return spark.read.parquet(snapshot_dir).drop("bucket")


def refresh_snapshot(spark: SparkSession, snapshot_dir: str, known_postings: DataFrame,
                     delivery: DataFrame, silver_disp: DataFrame, silver_account: DataFrame,
                     config: LedgerConfig = DEFAULT_CONFIG, buckets: int = SNAPSHOT_BUCKETS,
                     delivery_id: str | None = None) -> DataFrame:
    """Bring the stored snapshot up to date after a delivery of raw postings.

    ``known_postings`` is the clean ledger the snapshot was built from. Accounts that
    receive a trans_id not in it are recomputed from their whole ledger; only the
    storage buckets holding such accounts are rewritten (dynamic partition overwrite),
    and rows of other accounts in those buckets are carried over unchanged. Deliveries with
    a ``delivery_id`` of their own can be repeated after a stop at any point.
    """

    def replacement() -> DataFrame:
        # The new postings decide four times which rows are touched, so they are found once and stored.
        staged = f"{snapshot_dir.rstrip('/')}_staging/{uuid.uuid4().hex}"
        (silver.silver_trans(delivery, config).join(known_postings.select("trans_id"), "trans_id", "left_anti")
         .select(*known_postings.columns).write.parquet(staged))
        fresh = spark.read.parquet(staged)
        affected = fresh.select("account_id").distinct()
        ledger = known_postings.join(affected, "account_id", "left_semi").unionByName(fresh)
        accounts = silver_account.join(affected, "account_id", "left_semi")
        days = ledger_days.account_days(ledger_days.posting_facts_from_silver(ledger))
        rebuilt = gold.fact_account_monthly(days, silver_disp, accounts, config).withColumn(
            "bucket", _bucket(buckets=buckets))
        touched = affected.select(_bucket(buckets=buckets).alias("bucket")).distinct()
        current = spark.read.parquet(snapshot_dir)
        kept = current.join(touched, "bucket", "left_semi").join(affected, "account_id", "left_anti")
        return kept.unionByName(rebuilt.select(*current.columns))

    replace_partitions(spark, replacement, snapshot_dir, "bucket", delivery_id or uuid.uuid4().hex)
    return read_snapshot(spark, snapshot_dir)
