"""The account-day summary: the one pre-aggregate of the ledger that the snapshot, the
flow reports and the first/last posting reports are built from.

Raw postings are first reduced to fixed-width columns (dates decoded, direction and
purpose turned into flags, row by row before any shuffle). Re-deliveries are then
dropped with a hash aggregation on trans_id that keeps each column of the earliest
delivery (``min_by`` over ingested_at; copies with the same trans_id and ingested_at are
identical). Postings are finally summed per (account, day); that aggregation combines
map-side, so an account holding a third of the ledger leaves each task as one row per
day. Neither aggregation needs a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, LedgerConfig
from ledgerlens.functions import codes
from ledgerlens.functions import columns as C

MONEY_SUM = "decimal(28,2)"
FACT_COLUMNS = ["trans_id", "account_id", "trans_date", "amount", "balance", "is_credit", "is_debit", "is_penalty"]


def _flags(direction, purpose):
    return [(direction == codes.CREDIT).alias("is_credit"), (direction == codes.DEBIT).alias("is_debit"),
            F.coalesce(purpose == codes.PENALTY_PURPOSE, F.lit(False)).alias("is_penalty")]


def posting_facts(trans: DataFrame, config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """One fixed-width row per trans_id of the raw ledger, from its earliest delivery."""
    purpose = C.decode(C.blank_to_null(C.trim_spaces("k_symbol")), codes.PURPOSE_LABELS)
    narrow = trans.select(
        "trans_id", "account_id", C.parse_yymmdd("date", config).alias("trans_date"), "amount", "balance",
        *_flags(C.decode_direction("type"), purpose),
        F.coalesce("ingested_at", F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")).alias("_at"))
    kept = [c for c in FACT_COLUMNS if c != "trans_id"]
    return narrow.groupBy("trans_id").agg(*[F.min_by(c, "_at").alias(c) for c in kept])


def posting_facts_from_silver(silver_trans: DataFrame) -> DataFrame:
    """The same fixed-width rows from a clean ledger (already one row per trans_id)."""
    return silver_trans.select("trans_id", "account_id", "trans_date", "amount", "balance",
                               *_flags(F.col("direction"), F.col("purpose")))


def account_days(facts: DataFrame) -> DataFrame:
    """Per (account, posting day): postings, flows, penalties, overdraft flag, and the day's
    first posting and last posting with a balance, in trans_id order."""
    b, tid, amt = F.col("balance"), F.col("trans_id"), F.col("amount")
    signed = F.when(F.col("is_debit"), -amt).otherwise(amt)
    with_balance = F.when(b.isNotNull(), tid)
    return facts.groupBy("account_id", "trans_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("is_credit"), amt).otherwise(0)).alias("money_in"),
        F.sum(F.when(F.col("is_debit"), amt).otherwise(0)).alias("money_out"),
        F.sum(signed).alias("net_flow"),
        F.count_if(F.col("is_penalty")).alias("n_penalty"),
        F.max(F.when(b < 0, 1).otherwise(0)).alias("had_negative_balance"),
        F.max_by(b, with_balance).alias("last_balance"),
        F.max(with_balance).alias("last_trans_id"),
        F.min(tid).alias("first_trans_id"),
        F.min_by(b, tid).alias("first_balance"),
        F.min_by(signed, tid).alias("first_signed_amount"))


def monthly_from_days(days: DataFrame) -> DataFrame:
    """Per (account, month): the measures of the monthly snapshot, before owner scaling."""
    last = F.col("last_balance")
    return days.groupBy("account_id", F.trunc("trans_date", "month").alias("month_start")).agg(
        F.sum("n").alias("n_transactions"),
        F.sum("money_in").cast(MONEY_SUM).alias("money_in"),
        F.sum("money_out").cast(MONEY_SUM).alias("money_out"),
        F.sum("net_flow").cast(MONEY_SUM).alias("net_flow"),
        F.sum("n_penalty").alias("n_penalty"),
        F.max("had_negative_balance").cast("int").alias("had_negative_balance"),
        F.max_by(last, F.when(last.isNotNull(), F.col("trans_date"))).alias("end_balance"))


def period_flows(days: DataFrame, *period: str) -> DataFrame:
    """Per account and period ('year', 'month' 1-12, 'month_start'): postings (n) and flows."""
    d = F.col("trans_date")
    parts = {"year": F.year(d), "month": F.month(d), "month_start": F.trunc(d, "month")}
    return days.groupBy("account_id", *[parts[p].alias(p) for p in period]).agg(
        F.sum("n").alias("n"), F.sum("money_in").alias("money_in"),
        F.sum("money_out").alias("money_out"), F.sum("net_flow").alias("net_flow"))


def last_postings(days: DataFrame) -> DataFrame:
    """Per account with a balance: its last posting in (date, id) order among those with one."""
    has = F.col("last_trans_id").isNotNull()
    order = F.when(has, F.col("trans_date"))
    return days.where(has).groupBy("account_id").agg(
        F.max_by("last_trans_id", order).alias("last_trans_id"),
        F.max(order).alias("last_date"),
        F.max_by("last_balance", order).alias("closing_balance"))


def first_postings(days: DataFrame) -> DataFrame:
    """Per account: its first posting in (date, id) order."""
    d = F.col("trans_date")
    return days.groupBy("account_id").agg(
        F.min_by("first_trans_id", d).alias("first_trans_id"), F.min(d).alias("first_date"),
        F.min_by("first_balance", d).alias("first_balance"),
        F.min_by("first_signed_amount", d).alias("first_signed_amount"))
