"""Forecast of money in and out per month, from the postings of earlier years.

A month's forecast is its usual share of a year's money, times the money of the year before, times
a growth factor. The share is the mean over all earlier years with postings. Growth seldom lasts at
its pace, so half of the last year's growth is carried on, within bounds that keep a first year
with few accounts from running away. On years that are all alike the forecast repeats them.

Postings are summed per month first; everything after that works on one row a month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, LedgerConfig

MONEY_SUM = "decimal(28,2)"
#: Share of the last year's growth that is carried on, and the factors it stays between.
CARRIED, LEAST, MOST = 0.5, 0.5, 2.0


def monthly_flows(facts: DataFrame) -> DataFrame:
    """(month_start, money_in, money_out) over all postings; see ``ledger_days.posting_facts``."""
    amount = lambda side: F.sum(F.when(F.col(side), F.col("amount")).otherwise(0)).cast(MONEY_SUM)
    return facts.groupBy(F.trunc("trans_date", "month").alias("month_start")).agg(
        amount("is_credit").alias("money_in"), amount("is_debit").alias("money_out"))


def _forecast(value: str) -> Column:
    """Expected ``value`` of each month from the rows of earlier years."""
    same_month = Window.partitionBy("month").orderBy("year")
    total = F.col(f"{value}_year")
    last, before = F.lag(total, 1).over(same_month), F.lag(total, 2).over(same_month)
    growth = F.when(before > 0, F.greatest(F.lit(LEAST), F.least(F.lit(MOST), 1 + CARRIED * (last / before - 1)))).otherwise(1.0)
    share = F.avg(F.when(total > 0, F.col(value).cast("double") / total)).over(same_month.rowsBetween(Window.unboundedPreceding, -1))
    return F.coalesce(share * last * growth, F.lit(0.0))


def liquidity_forecast(facts: DataFrame, config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per month of the calendar's last year, a test year, and of the year after it.

    The test year's months have both the true values and what was forecast before the year began."""
    first, last = config.calendar_start.year, config.calendar_end.year
    months = facts.sparkSession.range(12 * first, 12 * (last + 2)).select(
        F.floor(F.col("id") / 12).cast("int").alias("year"), (F.col("id") % 12 + 1).cast("int").alias("month")).withColumn(
        "month_start", F.make_date("year", "month", F.lit(1)))
    known = facts.where(F.col("trans_date").between(F.lit(config.calendar_start), F.lit(config.calendar_end)))
    filled = months.join(monthly_flows(known), "month_start", "left").select(
        "year", "month", "month_start", *[F.coalesce(c, F.lit(0)).cast(MONEY_SUM).alias(c) for c in ("money_in", "money_out")])
    of_year = Window.partitionBy("year")
    filled = filled.select("*", *[F.sum(c).over(of_year).cast("double").alias(f"{c}_year") for c in ("money_in", "money_out")])
    forecast = filled.select("*", _forecast("money_in").alias("forecast_in"), _forecast("money_out").alias("forecast_out")).where(F.col("year") >= last)
    actual = lambda value: F.when(F.col("year") <= last, value).cast(MONEY_SUM)
    return forecast.select(
        "month_start", actual(F.col("money_in")).alias("actual_in"), actual(F.col("money_out")).alias("actual_out"),
        actual(F.col("money_in") - F.col("money_out")).alias("actual_net"), "forecast_in", "forecast_out",
        (F.col("forecast_in") - F.col("forecast_out")).alias("forecast_net"))
