"""Jobs that look along the calendar: risk as it was known, whether its signs held, and what is to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import credit, forecast, ledger_days, risk_history
from ledgerlens.plans.model import LedgerModel


def account_risk_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each account's risk segment and reason as versions with validity dates."""
    m = LedgerModel.from_raw_dir(spark, raw_dir)
    return risk_history.account_risk_history(m.fact_account_monthly, m.config)


def churn_signal_backtest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of accounts gone dormant six months later, per month and warning sign."""
    m = LedgerModel.from_raw_dir(spark, raw_dir)
    return risk_history.churn_signal_backtest(m.fact_account_monthly, config=m.config)


def liquidity_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Money in and out per month: the last year against its forecast, and the year to come."""
    m = LedgerModel.from_raw_dir(spark, raw_dir)
    return forecast.liquidity_forecast(ledger_days.posting_facts(m.raw["trans"], m.config), m.config)


def loan_default_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running loans with their probability of default, and the model's quality on unseen loans."""
    m = LedgerModel.from_raw_dir(spark, raw_dir)
    return credit.score_running_loans(credit.loan_features(m.raw["loan"], m.ledger_days, m.silver_account, m.silver_district, m.config))
