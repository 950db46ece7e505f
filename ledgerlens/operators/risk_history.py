"""Account risk over time: versions with validity dates, and how well the warning signs foretell.

The risk rules of the account dimension look back from one month. Here they are applied to every
month of the snapshot, by one window over each account's months: the snapshot has no gaps, so the
balances of the months before are the rows before. All windows share the snapshot's partitioning
by account; postings are never read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, LedgerConfig
from ledgerlens.functions import columns as C
from ledgerlens.operators.gold import declining_streak


def _by_month() -> WindowSpec:
    return Window.partitionBy("account_id").orderBy("month_start")


def monthly_risk(monthly: DataFrame, config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """(account_id, month_start, end_balance, risk_segment_code, risk_reason_code): each account's
    state in each snapshot month, as it was known at that month's end."""
    so_far = _by_month().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = monthly.select(
        "account_id", "month_start", F.col("end_balance").alias("t0"),
        *[F.lag("end_balance", i).over(_by_month()).alias(f"t{i}") for i in range(1, config.declining_months + 1)],
        F.max(F.when(F.col("n_transactions") > 0, F.col("month_start"))).over(so_far).alias("last_active"))
    rules = (C.months_between_calendar("last_active", "month_start"), declining_streak(config.declining_months), config)
    return state.select("account_id", "month_start", F.col("t0").alias("end_balance"),
                        C.risk_segment_code(*rules).alias("risk_segment_code"), C.risk_reason_code(*rules).alias("risk_reason_code"))


def account_risk_history(monthly: DataFrame, config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per version: neighbouring months of an account with the same segment and reason.

    Versions follow each other without a gap. The last one is open: it has no end date yet."""
    state = F.struct("risk_segment_code", "risk_reason_code")
    before = F.lag(state).over(_by_month())
    starts = monthly_risk(monthly, config).withColumn("starts", before.isNull() | (before != state))
    # Only months that start a version stay; the next of them tells where a version ends.
    following = F.lead("month_start").over(_by_month())
    return starts.where("starts").select(
        "account_id", F.col("month_start").alias("valid_from"), F.date_sub(following, 1).alias("valid_to"),
        "risk_segment_code", "risk_reason_code", following.isNull().alias("is_current"))


def risk_as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """(account_id, risk_segment_code, risk_reason_code) of the versions valid on ``day``; reports on a
    past month join these where they would join the account dimension."""
    return history.where((F.col("valid_from") <= F.lit(day)) & (F.col("is_current") | (F.col("valid_to") >= F.lit(day)))).select(
        "account_id", "risk_segment_code", "risk_reason_code")


def churn_signal_backtest(monthly: DataFrame, months_later: int = 6, config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per month and warning sign: how many of the accounts not yet dormant were so some months later.

    The sign is what was known at the month's end; only the outcome looks ahead. The last months,
    whose outcome isn't known yet, are left out."""
    later = F.lead("risk_segment_code", months_later).over(_by_month())
    known = monthly_risk(monthly, config).select("*", later.alias("later")).where("later is not null and risk_segment_code != 'DORMANT'")
    return known.groupBy(F.col("month_start").alias("as_of_month"), "risk_reason_code").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.count_if(F.col("later") == "DORMANT").alias("n_dormant_later")).select(
        "*", C.pct("n_dormant_later", "n_accounts").alias("dormant_pct"))
