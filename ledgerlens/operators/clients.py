"""People and what they hold, and what each deposit costs the bank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import columns as C

MONEY_SUM = "decimal(28,2)"
RUNNING_LOANS = ("C", "D")
INTEREST, CHARGES = "Interest credited", ("Service fee", "Penalty interest")


def client_overview(silver_client: DataFrame, disp: DataFrame, dim_account: DataFrame, card: DataFrame, loan: DataFrame,
                    standing_order: DataFrame) -> DataFrame:
    """One row per client, authorised users included: accounts owned and used, and what the owned ones hold.

    Everything is summed per account, or per link for cards, before it meets the clients, so no join
    multiplies rows. An account with two owners counts in full for each."""
    loans = loan.where(F.col("status").isin(*RUNNING_LOANS)).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("amount").alias("loan_amount"))
    orders = standing_order.groupBy("account_id").agg(F.count(F.lit(1)).alias("orders"))
    accounts = dim_account.select("account_id", "current_balance", C.is_at_risk("risk_segment_code").cast("int").alias("at_risk")).join(
        loans, "account_id", "left").join(orders, "account_id", "left")
    links = disp.groupBy("client_id", "account_id").agg(
        F.max(F.col("type") == "OWNER").alias("owns"), F.max(F.col("type") == "DISPONENT").alias("uses"))
    owned = lambda c, kind="bigint": F.coalesce(F.sum(F.when(F.col("owns"), c)), F.lit(0)).cast(kind)
    held = links.join(accounts, "account_id").groupBy("client_id").agg(
        F.count_if("owns").alias("n_owned"), F.count_if("uses").alias("n_authorised"), owned(F.col("current_balance"), MONEY_SUM).alias("balance"),
        owned(F.col("at_risk")).alias("n_at_risk"), owned(F.col("loans")).alias("n_running_loans"),
        owned(F.col("loan_amount"), MONEY_SUM).alias("running_loan_amount"), owned(F.col("orders")).alias("n_standing_orders"))
    cards = disp.select("disp_id", "client_id").join(card.groupBy("disp_id").agg(F.count(F.lit(1)).alias("n")), "disp_id").groupBy(
        "client_id").agg(F.sum("n").alias("n_cards"))
    money = ("balance", "running_loan_amount")
    counts = ["n_owned", "n_authorised", "balance", "n_at_risk", "n_cards", "n_running_loans", "running_loan_amount", "n_standing_orders"]
    return silver_client.join(held, "client_id", "left").join(cards, "client_id", "left").select(
        "client_id", "gender", "birth_date",
        *[F.coalesce(c, F.lit(0)).cast(MONEY_SUM if c in money else "bigint").alias(c) for c in counts])


def deposit_funding_cost(postings: DataFrame, monthly: DataFrame) -> DataFrame:
    """Per account and year: interest paid, fees and penalties charged, and the deposit's cost as a yearly rate.

    ``postings`` has one row per trans_id with account_id, trans_date, amount and purpose; each counts once
    however many owners the account has. A negative cost is what the bank earned."""
    paid = lambda condition: F.sum(F.when(condition, F.col("amount")).otherwise(0))
    flows = postings.where(F.col("purpose").isin(INTEREST, *CHARGES)).groupBy("account_id", F.year("trans_date").alias("year")).agg(
        paid(F.col("purpose") == INTEREST).alias("interest"), paid(F.col("purpose").isin(*CHARGES)).alias("charged"))
    years = monthly.groupBy("account_id", F.year("month_start").alias("year")).agg(
        F.count(F.lit(1)).cast("int").alias("n_months"), (F.sum("end_balance").cast("double") / F.count("end_balance")).alias("avg_balance"))
    money = lambda c: F.coalesce(c, F.lit(0)).cast(MONEY_SUM)
    cost = years.join(flows, ["account_id", "year"], "left").select(
        "account_id", "year", "n_months", "avg_balance", money("interest").alias("interest_paid"), money("charged").alias("charges"))
    net = (F.col("interest_paid") - F.col("charges")).cast(MONEY_SUM)
    rate = 100 * net.cast("double") / F.col("avg_balance") * 12 / F.col("n_months")
    return cost.select("*", net.alias("net_cost"), F.when(F.col("avg_balance") > 0, rate).alias("cost_pct"))
