"""Batch builds on storage: raw to silver, silver to gold, and the full refresh.

Outputs go under the session's shared checkpoint folder, in a folder that depends only
on the input folder, so a rerun after a stop finds and finishes the earlier work:

    <spark.checkpoint.dir>/ledger/<hash of raw_dir>/silver/<table>
    <spark.checkpoint.dir>/ledger/<hash of raw_dir>/gold/<table>
"""

from __future__ import annotations

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, LedgerConfig
from ledgerlens.operators import gold, reports
from ledgerlens.plans.model import GOLD_TABLES, SILVER_TABLES, LedgerModel
from ledgerlens.schemas import MODEL_TABLES, RAW_TABLES
from ledgerlens.sources import layers
from ledgerlens.sources.raw import load_raw
from ledgerlens.sources.workspace import job_dir


# Row counts of the bank's full 1993-1998 delivery, as published with the dataset;
# the load check compares each raw table with them.
PUBLISHED_ROW_COUNTS = {
    "bank_account": 4500,
    "card": 892,
    "client": 5369,
    "disp": 5369,
    "district": 77,
    "loan": 682,
    "standing_order": 6471,
    "trans": 1056320,
}


def input_signature(frames: dict[str, DataFrame]) -> str:
    """A digest of every input file's path, size and modification time.

    Files are listed, not read: the binary source leaves out the content unless it is asked for.
    Changed, added or removed files change the digest. One job for all tables."""
    spark = next(iter(frames.values())).sparkSession
    paths = sorted({unquote(path) for df in frames.values() for path in df.inputFiles()})
    if not paths:
        return "0:None"
    h = F.xxhash64("path", "length", "modificationTime")
    row = spark.read.format("binaryFile").load(paths).agg(F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("s")).first()
    return f"{row['n']}:{row['s']}"


def fingerprint(raw_dir: str, config: LedgerConfig = DEFAULT_CONFIG, signature: str = "") -> str:
    return hashlib.sha1(f"{raw_dir}|{config}|{signature}".encode()).hexdigest()


def output_dir(spark: SparkSession, raw_dir: str) -> str:
    return job_dir(spark, "ledger", raw_dir)


def write_silver(spark: SparkSession, raw_dir: str, out_dir: str, resume: bool = False,
                 config: LedgerConfig = DEFAULT_CONFIG) -> tuple[list[tuple[str, int]], str]:
    """Clean the five model tables and write them; every missing input is named before writing.

    Returns the (table_name, n_rows) report and the fingerprint of the inputs, which
    marks every table written from them."""
    raw = load_raw(spark, raw_dir, MODEL_TABLES)
    model = LedgerModel(spark, raw, config)
    fp = fingerprint(raw_dir, config, input_signature(raw))
    return layers.write_layer(spark, model.silver_tables(), f"{out_dir}/silver", fp, resume), fp


def write_gold(spark: SparkSession, out_dir: str, fp: str, resume: bool = False,
               config: LedgerConfig = DEFAULT_CONFIG) -> list[tuple[str, int]]:
    """Build the six gold tables from the written silver tables and write them.

    The monthly snapshot is written first and read back, so the account dimension
    builds on the stored snapshot instead of recomputing it from the ledger.
    """
    silver_dir, gold_dir = f"{out_dir}/silver", f"{out_dir}/gold"
    silver = layers.scan_layer(spark, silver_dir, SILVER_TABLES)
    model = LedgerModel(spark, config=config, silver_tables=silver)
    first = layers.write_layer(spark, {"fact_account_monthly": model.fact_account_monthly}, gold_dir, fp, resume)
    monthly = layers.read_table(spark, gold_dir, "fact_account_monthly")
    rest = {
        "dim_date": lambda: model.dim_date,
        "dim_district": lambda: model.dim_district,
        "dim_client": lambda: model.dim_client,
        "dim_account": lambda: gold.dim_account(model.silver_account, monthly, config),
        "fact_transaction": lambda: model.fact_transaction,
    }
    report = first + layers.write_layer(spark, rest, gold_dir, fp, resume)
    return sorted(report)


def build_silver(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw tables to the five silver tables on storage; one (table_name, n_rows) row each."""
    report, _ = write_silver(spark, raw_dir, output_dir(spark, raw_dir))
    return layers.report_frame(spark, report)


def build_gold(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver tables on storage to the six gold tables; one (table_name, n_rows) row each.

    Silver tables already written for this input are used as they are; missing ones
    are built first.
    """
    out = output_dir(spark, raw_dir)
    _, fp = write_silver(spark, raw_dir, out, resume=True)
    return layers.report_frame(spark, write_gold(spark, out, fp))


def ledger_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw to silver to gold, then the churn-risk summary from the written account dimension.

    Tables completed by an earlier, interrupted run on the same input are kept; the rest
    are rewritten whole, so the result equals that of an uninterrupted run.
    """
    out = output_dir(spark, raw_dir)
    _, fp = write_silver(spark, raw_dir, out, resume=True)
    write_gold(spark, out, fp, resume=True)
    return reports.risk_segment_summary(layers.read_table(spark, f"{out}/gold", "dim_account"))


def raw_load_check(spark: SparkSession, raw_dir: str, expected: dict[str, int] | None = None) -> DataFrame:
    """Load the eight raw tables and compare each row count with an expected count.

    A mismatch is reported as ``matches = false``, never raised; a table missing from
    ``expected`` gets NULL. All counts run as one job.
    """
    expected = PUBLISHED_ROW_COUNTS if expected is None else expected
    frames = load_raw(spark, raw_dir, RAW_TABLES)
    counts = None
    for name, df in frames.items():
        c = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        counts = c if counts is None else counts.unionByName(c)
    exp = spark.createDataFrame([(k, v) for k, v in expected.items()] or [("", None)],
                                "table_name string, expected_rows bigint")
    return counts.join(F.broadcast(exp), "table_name", "left").select(
        "table_name", "n_rows", "expected_rows", (F.col("n_rows") == F.col("expected_rows")).alias("matches"))
