"""Jobs over a folder of raw tables: the silver tables, the star schema and its reports.

Each job takes ``(spark, raw_dir)`` and returns a lazy DataFrame over the whole tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, LedgerConfig
from ledgerlens.functions import columns as C
from ledgerlens.operators import clients, gold, reports, silver
from ledgerlens.plans.model import LedgerModel


def _model(spark: SparkSession, raw_dir: str, config: LedgerConfig = DEFAULT_CONFIG) -> LedgerModel:
    return LedgerModel.from_raw_dir(spark, raw_dir, config=config)


# silver -------------------------------------------------------------------
def silver_district(spark: SparkSession, raw_dir: str) -> DataFrame:
    """District table renamed and typed; non-numeric indicators become NULL."""
    return _model(spark, raw_dir).silver_district


def silver_account(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accounts with decoded statement frequency and parsed opening date."""
    return _model(spark, raw_dir).silver_account


def silver_disp(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Owner links between clients and accounts."""
    return _model(spark, raw_dir).silver_disp


def silver_client(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clients with gender and birth date decoded from the birth number."""
    return _model(spark, raw_dir).silver_client


def silver_trans(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean ledger, one row per posting."""
    return _model(spark, raw_dir).silver_trans


# gold ---------------------------------------------------------------------
def dim_client(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Owners with age at the as-of year and age band."""
    return _model(spark, raw_dir).dim_client


def fact_transaction(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Postings with owner, account district and signed amount."""
    return _model(spark, raw_dir).fact_transaction


def fact_account_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gap-free monthly account snapshot."""
    return _model(spark, raw_dir).fact_account_monthly


def account_risk_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-account churn-risk features at the as-of month."""
    return _model(spark, raw_dir).account_risk_features


def dim_account(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Account dimension with risk segment, balance tier and risk reason."""
    return _model(spark, raw_dir).dim_account


def dim_district(spark: SparkSession, raw_dir: str) -> DataFrame:
    """District dimension."""
    return _model(spark, raw_dir).dim_district


# reports ------------------------------------------------------------------
def risk_segment_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accounts and balance per churn-risk segment: how many may leave, holding how much."""
    return reports.risk_segment_summary(_model(spark, raw_dir).dim_account)


def _fact_days(m: LedgerModel) -> DataFrame:
    """Account-day summary of fact postings counted once per trans_id (accounts with an owner)."""
    linked = gold.owner_accounts(m.silver_disp, m.silver_account).select("account_id")
    return m.ledger_days.join(linked, "account_id", "left_semi")


def _links(m: LedgerModel) -> DataFrame:
    return gold.link_multiplicity(m.silver_disp, m.silver_account)


def risk_by_tier(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per balance tier: accounts, at-risk accounts and their balance."""
    return reports.risk_by_tier(_model(spark, raw_dir).dim_account)


def risk_reason_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    """At-risk accounts split into stopped and still transacting."""
    return reports.risk_reason_split(_model(spark, raw_dir).dim_account)


def deposit_concentration(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of accounts against share of deposits per tier, cumulatively from the top."""
    return reports.deposit_concentration(_model(spark, raw_dir).dim_account)


def yearly_flows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per year: postings, money in and out, net flow, volume multiple."""
    m = _model(spark, raw_dir)
    return reports.yearly_flows(reports.fact_flows(m.ledger_days, _links(m), "year"))


def portfolio_balance(spark: SparkSession, raw_dir: str, grain: str = "year") -> DataFrame:
    """Closing balance per year (or quarter or month) and growth on a year earlier."""
    return reports.portfolio_balance(_model(spark, raw_dir).fact_account_monthly, grain)


def monthly_seasonality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per calendar month: mean yearly flows and postings against the other months."""
    m = _model(spark, raw_dir)
    return reports.monthly_seasonality(reports.fact_flows(m.ledger_days, _links(m), "year", "month"))


def penalty_vs_tenure(spark: SparkSession, raw_dir: str) -> DataFrame:
    """At-risk against active accounts on penalties and tenure."""
    return reports.penalty_vs_tenure(_model(spark, raw_dir).dim_account)


def retention_scenarios(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Workload and money protected by four retention scenarios."""
    return reports.retention_scenarios(_model(spark, raw_dir).dim_account)


def at_risk_watchlist(spark: SparkSession, raw_dir: str, n: int = 100) -> DataFrame:
    """The top n at-risk accounts, still-transacting ones first."""
    return reports.at_risk_watchlist(_model(spark, raw_dir).dim_account, n)


def district_correlation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Correlation across districts of mean balance with four district indicators."""
    m = _model(spark, raw_dir)
    return reports.district_correlation(m.dim_account, m.dim_district)


def balance_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Closing balances against signed flows and the last snapshot month."""
    m = _model(spark, raw_dir)
    return reports.balance_reconciliation(_fact_days(m), m.fact_account_monthly, m.config)


def opening_balance_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accounts whose opening balance was never posted."""
    return reports.opening_balance_gaps(_fact_days(_model(spark, raw_dir)))


def accounts_opened_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """New accounts per opening year."""
    return reports.accounts_opened_by_year(_model(spark, raw_dir).silver_account)


def activity_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Postings per account per month, over calendar and open months."""
    return reports.activity_rate(_model(spark, raw_dir).fact_account_monthly)


def product_penetration(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of accounts with a card and with a loan."""
    m = _model(spark, raw_dir)
    return reports.product_penetration(m.raw["bank_account"], m.raw["disp"], m.raw["card"], m.raw["loan"])


def counterparty_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How often postings name a counterparty bank and account."""
    trans = _model(spark, raw_dir).raw["trans"]
    return reports.counterparty_coverage(silver.distinct_postings(trans, ["bank", "account"]))


def cross_sell_targets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Active high-balance accounts without a card."""
    m = _model(spark, raw_dir)
    return reports.cross_sell_targets(m.dim_account, m.raw["disp"], m.raw["card"], m.raw["loan"])


def _recent_postings(m: LedgerModel, columns: list[str], months: int) -> DataFrame:
    """Distinct postings with their date, from the start of the month ``months`` before the as-of
    month up to the as-of day. Of all other deliveries only the id and time are read: a posting whose
    earliest delivery has another date doesn't belong here."""
    year, month = divmod(m.config.as_of.year * 12 + m.config.as_of.month - 1 - months, 12)
    within = C.packed_between("date", dt.date(year, month + 1, 1), m.config.as_of)
    recent = silver.first_deliveries(m.raw["trans"].where(within), columns)
    others = m.raw["trans"].where(~within).select(F.col("trans_id").alias("other_id"), F.col("ingested_at").alias("other_at"))
    own = recent.join(others, (F.col("trans_id") == F.col("other_id")) & (F.col("other_at") < F.col("first_ingested_at")), "left_anti")
    return own.drop("first_ingested_at").withColumn("trans_date", C.parse_yymmdd("date", m.config))


def outflow_by_counterparty_bank(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Where declining accounts send their money in the last four months, per bank."""
    m = _model(spark, raw_dir)
    postings = _recent_postings(m, ["account_id", "date", "operation", "amount", "bank"], m.config.declining_months)
    return reports.outflow_by_counterparty_bank(m.dim_account, postings, m.config)


def opening_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of each opening-year cohort still posting in each later year."""
    m = _model(spark, raw_dir)
    return reports.opening_cohort_retention(m.dim_account, m.fact_account_monthly, m.config)


def risk_segment_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Risk segments recomputed at each month-end of the as-of year."""
    m = _model(spark, raw_dir)
    return reports.risk_segment_trend(m.fact_account_monthly, m.config)


def star_slice(spark: SparkSession, raw_dir: str, by=("year", "region", "risk_segment_code"),
               gender: str = "Female") -> DataFrame:
    """Flows and clients of one gender's accounts, by year, region and risk segment
    (or any other slice attributes)."""
    m = _model(spark, raw_dir)
    links = gold.owner_accounts(m.silver_disp, m.silver_account)
    return reports.star_slice(m.ledger_days, links, m.dim_client, m.dim_account, m.dim_district, by,
                              client_filter=F.col("gender") == gender)


def star_integrity_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One pass/fail row per invariant of the star schema."""
    m = _model(spark, raw_dir)
    return reports.star_integrity_checks(m.ledger_days, m.silver_disp, m.silver_account,
                                         m.dim_account, m.fact_account_monthly)


def standing_order_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of transfers out, and of their money, that follow a standing order, per bank."""
    m = _model(spark, raw_dir)
    postings = silver.distinct_postings(m.raw["trans"], ["account_id", "operation", "amount", "bank", "account"])
    return reports.standing_order_coverage(postings, m.raw["standing_order"])


def age_band_flows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Postings, flows and distinct owners by owner age band and region, all owners."""
    m = _model(spark, raw_dir)
    links = gold.owner_accounts(m.silver_disp, m.silver_account)
    return reports.star_slice(m.ledger_days, links, m.dim_client, m.dim_account, m.dim_district,
                              by=("age_band_code", "region"))


def standing_order_lapse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Standing-order destinations paid in the prior year but not in the last three months."""
    m = _model(spark, raw_dir)
    postings = _recent_postings(m, ["account_id", "date", "operation", "bank", "account"], m.config.declining_months + 11)
    return reports.standing_order_lapse(postings, m.raw["standing_order"], m.config)


def counterparty_bank_shift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Transfers out per receiving bank in the as-of year against the year before."""
    m = _model(spark, raw_dir)
    postings = _recent_postings(m, ["account_id", "date", "operation", "amount", "bank"], m.config.as_of.month + 11)
    return reports.counterparty_bank_shift(postings, m.config)


def account_bank_shift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accounts whose main receiving bank changed between the year before and the as-of year."""
    m = _model(spark, raw_dir)
    postings = _recent_postings(m, ["account_id", "date", "operation", "amount", "bank"], m.config.as_of.month + 11)
    return reports.account_bank_shift(postings, m.config)


def client_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every person with accounts, balance, risk, cards, running loans and standing orders."""
    m = _model(spark, raw_dir)
    return clients.client_overview(m.silver_client, m.raw["disp"], m.dim_account, m.raw["card"], m.raw["loan"], m.raw["standing_order"])


def deposit_funding_cost(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What each account's deposit cost the bank in each year, after fees and penalties."""
    m = _model(spark, raw_dir)
    postings = silver.clean_postings(silver.distinct_postings(m.raw["trans"], silver.SILVER_SOURCE_COLUMNS), m.config)
    return clients.deposit_funding_cost(postings, m.fact_account_monthly)
