"""Split delivered postings into a clean ledger and a table of those set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import DEFAULT_CONFIG, LedgerConfig
from ledgerlens.operators import quarantine, silver
from ledgerlens.sources import layers
from ledgerlens.sources.raw import load_raw
from ledgerlens.sources.workspace import job_dir


def write_checked_ledger(spark: SparkSession, raw: dict[str, DataFrame], out_dir: str,
                         config: LedgerConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Write ``silver_trans`` (sound postings, cleaned) and ``set_aside`` (deliveries as they came, with a
    reason) below ``out_dir``. The checks run once; both tables are cut from their stored result."""
    trans = raw["trans"]
    layers.write_table(spark, quarantine.faulty_accounts(trans, raw["bank_account"], raw["disp"]), out_dir, "faulty_accounts", "")
    checked = quarantine.check_deliveries(trans, layers.read_table(spark, out_dir, "faulty_accounts"), config)
    layers.write_table(spark, checked, out_dir, "checked", "")
    checked = layers.read_table(spark, out_dir, "checked")
    layers.write_layer(spark, {
        "silver_trans": silver.clean_postings(checked.where("reason is null"), config),
        "set_aside": checked.where("reason is not null")}, out_dir, "")
    return layers.scan_layer(spark, out_dir, ["silver_trans", "set_aside"])


def ledger_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Deliveries that the star schema would lose or stop at, with the reason; the others are written
    as a clean ledger."""
    raw = load_raw(spark, raw_dir, ["trans", "bank_account", "disp"])
    return write_checked_ledger(spark, raw, job_dir(spark, "quarantine", raw_dir))["set_aside"]
