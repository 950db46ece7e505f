"""Streaming jobs over a folder of ledger delivery files (``trans*.parquet``).

Each job keeps its sink and checkpoint under the session's shared checkpoint folder,
in a folder that depends on the source folder, so running it again resumes the stream
and processes only files it has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.workspace import job_dir
from ledgerlens.streaming import ledger_stream as S


def _dirs(spark: SparkSession, job: str, source_dir: str):
    base = job_dir(spark, job, source_dir)
    return f"{base}/sink", f"{base}/checkpoint"


def trans_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean ledger fed by the delivery stream: one row per posting, first delivery time kept."""
    return S.ingest(spark, source_dir, *_dirs(spark, "trans_stream_ingest", source_dir))


def overdraft_alert_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alert per posting that leaves an account overdrawn."""
    return S.overdraft_alerts(spark, source_dir, *_dirs(spark, "overdraft_alert_stream", source_dir))


def monthly_activity_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-account monthly activity kept current from the stream, late postings included."""
    return S.monthly_activity(spark, source_dir, *_dirs(spark, "monthly_activity_stream", source_dir))


def closing_balance_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's latest balance kept current from the stream."""
    return S.closing_balance(spark, source_dir, *_dirs(spark, "closing_balance_stream", source_dir))
