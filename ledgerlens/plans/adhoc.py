"""Ad-hoc Spark SQL over the raw tables, each registered as the view ``bronze_<name>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schemas import RAW_TABLES
from ledgerlens.sources.raw import load_raw, register_raw

# A question analysts ask first: how much money moves through accounts of each statement frequency.
DEFAULT_STATEMENTS = (
    """SELECT a.frequency, COUNT(*) AS n_transactions, SUM(t.amount) AS amount
       FROM bronze_trans t JOIN bronze_bank_account a ON t.account_id = a.account_id
       GROUP BY a.frequency""",
)


def run_statements(spark: SparkSession, raw_dir: str, statements) -> list[DataFrame]:
    """Register the raw tables, then run each statement; returns one DataFrame per statement."""
    register_raw(spark, load_raw(spark, raw_dir, RAW_TABLES))
    return [spark.sql(s) for s in statements]


def sql_over_raw(spark: SparkSession, raw_dir: str, statements=DEFAULT_STATEMENTS) -> DataFrame:
    """The result of the last statement of a user's ad-hoc SQL over the raw tables."""
    return run_statements(spark, raw_dir, statements)[-1]
