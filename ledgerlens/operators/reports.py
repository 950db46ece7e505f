"""Portfolio reports on the star schema: who the bank earns from and who it may lose.

Reports aggregate the account dimension or the facts first and only then apply
windows or joins, so every window runs over a handful of rows, never over accounts.
Small fixed lists (tiers, scenarios) are broadcast; account-sized sides never are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, LedgerConfig
from ledgerlens.functions import codes
from ledgerlens.functions import columns as C
from ledgerlens.operators import gold, ledger_days
from ledgerlens.operators.risk_history import monthly_risk

MONEY_SUM = "decimal(28,2)"


def _balance_sum(cond=None):
    b = F.coalesce(F.col("current_balance"), F.lit(0))
    if cond is not None:
        b = F.when(cond, b).otherwise(F.lit(0))
    return F.coalesce(F.sum(b), F.lit(0)).cast(MONEY_SUM)


def risk_segment_summary(dim_account: DataFrame) -> DataFrame:
    """Accounts and balance per churn-risk segment, with shares and an at-risk flag."""
    per_segment = dim_account.groupBy("risk_segment", "risk_segment_code").agg(
        F.count(F.lit(1)).alias("n_accounts"), _balance_sum().alias("balance"))
    everything = Window.partitionBy()
    return per_segment.select(
        "risk_segment", "risk_segment_code",
        C.is_at_risk("risk_segment_code").alias("is_at_risk"),
        "n_accounts", "balance",
        C.pct("n_accounts", F.sum("n_accounts").over(everything)).alias("pct_accounts"),
        C.pct("balance", F.sum("balance").over(everything)).alias("pct_balance"),
    )


def _tiers(spark) -> DataFrame:
    rows = [(i + 1, code, label) for i, (code, label) in enumerate(codes.BALANCE_TIERS)]
    return spark.createDataFrame(rows, "tier_rank int, balance_tier_code string, balance_tier string")


def risk_by_tier(dim_account: DataFrame) -> DataFrame:
    """Per balance tier: all accounts, at-risk accounts and their balance, with shares.

    All four tiers appear, also when empty; the tier list is four fixed rows.
    """
    at_risk = C.is_at_risk("risk_segment_code")
    per_tier = dim_account.groupBy("balance_tier_code").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.count_if(at_risk).alias("n_at_risk"),
        _balance_sum(at_risk).alias("at_risk_balance"))
    tiers = _tiers(dim_account.sparkSession)
    joined = F.broadcast(tiers).join(per_tier, "balance_tier_code", "left")
    everything = Window.partitionBy()
    n_risk = F.coalesce("n_at_risk", F.lit(0))
    bal = F.coalesce("at_risk_balance", F.lit(0)).cast(MONEY_SUM)
    return joined.select(
        "balance_tier", "balance_tier_code",
        F.coalesce("n_accounts", F.lit(0)).alias("n_accounts"),
        n_risk.alias("n_at_risk"),
        bal.alias("at_risk_balance"),
        C.pct(n_risk, F.sum(n_risk).over(everything)).alias("pct_of_at_risk_accounts"),
        C.pct(bal, F.sum(bal).over(everything)).alias("pct_of_at_risk_balance"))


def risk_reason_split(dim_account: DataFrame) -> DataFrame:
    """At-risk accounts by reason: stopped transacting, or still transacting with a falling balance."""
    per_reason = (dim_account.where(C.is_at_risk("risk_segment_code"))
                  .groupBy("risk_reason", "risk_reason_code")
                  .agg(F.count(F.lit(1)).alias("n_accounts"), _balance_sum().alias("balance")))
    return per_reason.select(
        "risk_reason", "risk_reason_code", "n_accounts", "balance",
        C.pct("n_accounts", F.sum("n_accounts").over(Window.partitionBy())).alias("pct_accounts"))


def deposit_concentration(dim_account: DataFrame) -> DataFrame:
    """Share of accounts against share of deposits per tier, and cumulatively from the top."""
    per_tier = dim_account.groupBy("balance_tier_code").agg(
        F.count(F.lit(1)).alias("n_accounts"), _balance_sum().alias("balance"))
    tiers = F.broadcast(_tiers(dim_account.sparkSession).drop("balance_tier"))
    t = tiers.join(per_tier, "balance_tier_code", "left").select(
        "tier_rank", "balance_tier_code",
        F.coalesce("n_accounts", F.lit(0)).alias("n_accounts"),
        F.coalesce("balance", F.lit(0)).cast(MONEY_SUM).alias("balance"))
    everything = Window.partitionBy()
    running = Window.orderBy("tier_rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (t.withColumn("cum_accounts", F.sum("n_accounts").over(running))
            .withColumn("cum_balance", F.sum("balance").over(running).cast(MONEY_SUM))
            .select("tier_rank", "balance_tier_code", "n_accounts", "balance",
                    C.pct("n_accounts", F.sum("n_accounts").over(everything)).alias("pct_accounts"),
                    C.pct("balance", F.sum("balance").over(everything)).alias("pct_balance"),
                    "cum_accounts", "cum_balance",
                    C.pct("cum_accounts", F.sum("n_accounts").over(everything)).alias("cum_pct_accounts"),
                    C.pct("cum_balance", F.sum("balance").over(everything)).alias("cum_pct_balance"))
            .orderBy("tier_rank"))


def fact_flows(days: DataFrame, links: DataFrame, *period: str) -> DataFrame:
    """Fact-table flows per account and period without joining the ledger to owners.

    The account-day summary is rolled up per (account, period) and scaled by the
    account's number of fact rows per posting (``links``): the same count, money in,
    money out and net flow as summing the fact table, from account-level rows only.
    """
    k = F.col("links")
    return ledger_days.period_flows(days, *period).join(links, "account_id").select(
        "account_id", *period,
        (F.col("n") * k).alias("n_transactions"),
        (F.col("money_in") * k).cast(MONEY_SUM).alias("money_in"),
        (F.col("money_out") * k).cast(MONEY_SUM).alias("money_out"),
        (F.col("net_flow") * k).cast(MONEY_SUM).alias("net_flow"))


def yearly_flows(flows: DataFrame) -> DataFrame:
    """Per year: postings, money in and out, net flow, and volume against the first year."""
    per_year = flows.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.sum("n_transactions").alias("n_transactions"),
        F.sum("money_in").cast(MONEY_SUM).alias("money_in"),
        F.sum("money_out").cast(MONEY_SUM).alias("money_out"),
        F.sum("net_flow").cast(MONEY_SUM).alias("net_flow"))
    first = F.min_by("n_transactions", "year").over(Window.partitionBy())
    return per_year.select("year", "n_transactions", "money_in", "money_out", "net_flow",
                           F.try_divide(F.col("n_transactions").cast("double"), first.cast("double")).alias("volume_multiple"))


def portfolio_balance(monthly: DataFrame, grain: str = "year") -> DataFrame:
    """Total balance at the end of each period and growth on the period a year earlier.

    Balances add across accounts within a month, never across months: the period's
    closing balance is the total of its last month with snapshot rows.
    """
    if grain not in ("year", "quarter", "month"):
        raise ValueError("grain must be 'year', 'quarter' or 'month'")
    per_month = monthly.groupBy("month_start").agg(F.sum("end_balance").alias("total"))
    per_period = per_month.groupBy(F.trunc("month_start", grain).alias("period_start")).agg(
        F.max("month_start").alias("last_month"),
        F.max_by("total", "month_start").cast(MONEY_SUM).alias("closing_balance"))
    prior = per_period.select(F.add_months("period_start", 12).alias("period_start"),
                              F.col("closing_balance").alias("prior_closing_balance"))
    return per_period.join(prior, "period_start", "left").select(
        "period_start", "last_month", "closing_balance", "prior_closing_balance",
        F.try_divide((F.col("closing_balance") - F.col("prior_closing_balance")).cast("double") * 100.0,
                     F.col("prior_closing_balance").cast("double")).alias("growth_pct"))


def monthly_seasonality(flows: DataFrame) -> DataFrame:
    """Per calendar month: yearly means of flows and postings, and each month against the others."""
    per_year_month = flows.groupBy("year", "month").agg(
        F.sum("money_in").alias("money_in"), F.sum("money_out").alias("money_out"),
        F.sum("net_flow").alias("net_flow"), F.sum("n_transactions").alias("n_transactions"))
    per_month = per_year_month.groupBy(F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("n_years"),
        F.avg(F.col("money_in").cast("double")).alias("avg_money_in"),
        F.avg(F.col("money_out").cast("double")).alias("avg_money_out"),
        F.avg(F.col("net_flow").cast("double")).alias("avg_net_flow"),
        F.avg(F.col("n_transactions").cast("double")).alias("avg_transactions"))
    everything = Window.partitionBy()
    n_months = F.count(F.lit(1)).over(everything)

    def vs_others(c):
        others = F.try_divide(F.sum(c).over(everything) - F.col(c), (n_months - 1).cast("double"))
        return F.when(n_months > 1, F.try_divide((F.col(c) - others) * 100.0, others))

    return per_month.select("month", "n_years", "avg_money_in", "avg_money_out", "avg_net_flow",
                            "avg_transactions",
                            vs_others("avg_money_out").alias("money_out_vs_others_pct"),
                            vs_others("avg_transactions").alias("transactions_vs_others_pct"))


def penalty_vs_tenure(dim_account: DataFrame) -> DataFrame:
    """At-risk against active accounts: share ever penalised, mean tenure, ratio of the shares."""
    cohort = F.when(C.is_at_risk("risk_segment_code"), "at_risk").when(
        F.col("risk_segment_code") == "ACTIVE", "active")
    per = dim_account.where(cohort.isNotNull()).groupBy(cohort.alias("cohort")).agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.avg(F.when(F.col("penalty_count") > 0, 100.0).otherwise(0.0)).alias("pct_ever_penalised"),
        F.avg(F.col("tenure_months").cast("double")).alias("avg_tenure_months"))
    both = dim_account.sparkSession.createDataFrame([("at_risk",), ("active",)], "cohort string")
    t = F.broadcast(both).join(per, "cohort", "left").select(
        "cohort", F.coalesce("n_accounts", F.lit(0)).alias("n_accounts"),
        "pct_ever_penalised", "avg_tenure_months")
    everything = Window.partitionBy()
    risk_pct = F.max(F.when(F.col("cohort") == "at_risk", F.col("pct_ever_penalised"))).over(everything)
    active_pct = F.max(F.when(F.col("cohort") == "active", F.col("pct_ever_penalised"))).over(everything)
    return t.select("cohort", "n_accounts", "pct_ever_penalised", "avg_tenure_months",
                    F.try_divide(risk_pct, active_pct).alias("penalty_ratio"))


# Retention scenarios: which balance tiers an outreach campaign covers.
RETENTION_SCENARIOS = {
    "all": ["VERY_HIGH", "HIGH", "MEDIUM", "LOW"],
    "high": ["HIGH"],
    "high_medium": ["HIGH", "MEDIUM"],
    "low": ["LOW"],
}


def retention_scenarios(dim_account: DataFrame, scenarios: dict | None = None) -> DataFrame:
    """Workload and money protected when a campaign covers the at-risk accounts of some tiers."""
    scenarios = scenarios or RETENTION_SCENARIOS
    spark = dim_account.sparkSession
    pairs = spark.createDataFrame([(s, t) for s, tiers in scenarios.items() for t in tiers],
                                  "scenario string, balance_tier_code string")
    names = spark.createDataFrame([(s,) for s in scenarios], "scenario string")
    per_tier = (dim_account.where(C.is_at_risk("risk_segment_code"))
                .groupBy("balance_tier_code")
                .agg(F.count(F.lit(1)).alias("n"), _balance_sum().alias("b")))
    totals = per_tier.agg(F.sum("n").alias("all_n"), F.sum("b").alias("all_b"))
    per_scenario = (F.broadcast(pairs).join(per_tier, "balance_tier_code", "inner")
                    .groupBy("scenario").agg(F.sum("n").alias("n_accounts"), F.sum("b").alias("balance")))
    t = (F.broadcast(names).join(per_scenario, "scenario", "left")
         .crossJoin(F.broadcast(totals)))
    n = F.coalesce("n_accounts", F.lit(0))
    b = F.coalesce("balance", F.lit(0)).cast(MONEY_SUM)
    return t.select("scenario", n.alias("n_accounts"), b.alias("balance"),
                    F.try_divide(b.cast("double"), n.cast("double")).alias("balance_per_account"),
                    C.pct(n, "all_n").alias("pct_workload"),
                    C.pct(b, "all_b").alias("pct_money"))


def at_risk_watchlist(dim_account: DataFrame, n: int = 100) -> DataFrame:
    """The n at-risk accounts to call first: still-transacting ones, then by balance.

    A top-n per partition followed by one merge of n rows per partition; the window that
    numbers the rows runs over those n rows only.
    """
    order = [F.when(F.col("risk_reason_code") == "DECLINING", 0).otherwise(1),
             F.col("current_balance").desc_nulls_last(), F.col("account_id").asc_nulls_last()]
    top = (dim_account.where(C.is_at_risk("risk_segment_code"))
           .select("account_id", "risk_segment_code", "risk_reason_code", "current_balance",
                   "months_inactive", "last_transaction_month", "district_id")
           .orderBy(*order).limit(n))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "account_id", "risk_segment_code", "risk_reason_code", "current_balance",
                         "months_inactive", "last_transaction_month", "district_id")


# District indicators correlated with mean account balance.
CORRELATION_INDICATORS = ["unemployment_96", "entrepreneurs_per_1000", "population", "avg_salary"]


def district_correlation(dim_account: DataFrame, dim_district: DataFrame,
                         indicators=CORRELATION_INDICATORS) -> DataFrame:
    """Pearson correlation across districts of mean balance with district indicators.

    Uses only districts where both values are present; NULL when fewer than two such
    districts or when either side is constant. t = r·sqrt((n−2)/(1−r²)).
    """
    means = (dim_account.where(F.col("current_balance").isNotNull())
             .groupBy("district_id").agg(F.avg(F.col("current_balance").cast("double")).alias("mean_balance")))
    joined = means.join(dim_district, "district_id")
    stacked = joined.select("mean_balance", F.explode(F.array(*[
        F.struct(F.lit(i).alias("indicator"), F.col(i).cast("double").alias("value")) for i in indicators
    ])).alias("kv")).select("kv.indicator", "kv.value", "mean_balance")
    per = stacked.groupBy("indicator").agg(
        F.regr_count("mean_balance", "value").alias("n_districts"),
        F.regr_sxy("mean_balance", "value").alias("sxy"),
        F.regr_sxx("mean_balance", "value").alias("sxx"),
        F.regr_syy("mean_balance", "value").alias("syy"))
    r = F.when(F.col("n_districts") >= 2,
               F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))))
    names = dim_account.sparkSession.createDataFrame([(i,) for i in indicators], "indicator string")
    out = F.broadcast(names).join(per.withColumn("r", r), "indicator", "left")
    n = F.coalesce("n_districts", F.lit(0))
    t = F.when((F.col("r").isNotNull()) & (n >= 3) & (F.abs("r") < 1),
               F.col("r") * F.sqrt((n - 2) / (1 - F.col("r") * F.col("r"))))
    return out.select("indicator", n.cast("bigint").alias("n_districts"), "r", t.alias("t_stat"))


def balance_reconciliation(fact_days: DataFrame, monthly: DataFrame,
                           config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Closing balances against summed signed flows and against the last snapshot month.

    ``fact_days`` is the account-day summary of fact postings counted once per trans_id
    (accounts with an owner). Gaps are reported, never assumed to be zero (unposted
    opening balances, same-day order).
    """
    closing = ledger_days.last_postings(fact_days).agg(
        F.sum("closing_balance").cast(MONEY_SUM).alias("closing_total"))
    flows = fact_days.agg(F.sum("net_flow").cast(MONEY_SUM).alias("flow_total"))
    snap = monthly.where(F.col("month_start") == F.lit(config.last_month)).agg(
        F.sum("end_balance").cast(MONEY_SUM).alias("snapshot_total"))
    t = closing.crossJoin(flows).crossJoin(snap)
    gap = (F.col("closing_total") - F.col("flow_total")).cast(MONEY_SUM)
    return t.select("closing_total", "flow_total", gap.alias("gap_flows"),
                    F.try_divide(gap.cast("double") * 100.0, F.col("closing_total").cast("double")).alias("gap_flows_pct"),
                    "snapshot_total",
                    (F.col("closing_total") - F.col("snapshot_total")).cast(MONEY_SUM).alias("gap_snapshot"))


def opening_balance_gaps(fact_days: DataFrame) -> DataFrame:
    """Accounts whose first balance is not their first signed amount: an unposted opening balance."""
    first = ledger_days.first_postings(fact_days)
    return first.where(F.col("first_balance") != F.col("first_signed_amount")).select(
        "account_id", "first_trans_id", "first_date", "first_balance", "first_signed_amount",
        (F.col("first_balance") - F.col("first_signed_amount")).cast("decimal(19,2)").alias("unposted_amount"))


def accounts_opened_by_year(silver_account: DataFrame) -> DataFrame:
    """New accounts per opening year."""
    return silver_account.groupBy(F.year("opened_date").cast("int").alias("opened_year")).agg(
        F.count(F.lit(1)).alias("n_accounts"))


def activity_rate(monthly: DataFrame) -> DataFrame:
    """Postings per account per month, over calendar months and over open months."""
    t = monthly.agg(F.sum("n_transactions").alias("n_transactions"),
                    F.count_distinct("account_id").alias("n_accounts"),
                    F.count_distinct("month_start").alias("n_calendar_months"),
                    F.count(F.lit(1)).alias("n_open_months"))
    n = F.coalesce(F.col("n_transactions"), F.lit(0)).cast("bigint")
    return t.select(n.alias("n_transactions"), "n_accounts", "n_calendar_months", "n_open_months",
                    F.try_divide(n.cast("double"), (F.col("n_accounts") * F.col("n_calendar_months")).cast("double"))
                    .alias("per_account_calendar_month"),
                    F.try_divide(n.cast("double"), F.col("n_open_months").cast("double")).alias("per_open_month"))


def accounts_with_card(disp: DataFrame, card: DataFrame) -> DataFrame:
    """Distinct accounts that have a card on any of their client links."""
    return disp.join(card.select("disp_id").distinct(), "disp_id", "left_semi").select("account_id").distinct()


def product_penetration(account: DataFrame, disp: DataFrame, card: DataFrame, loan: DataFrame) -> DataFrame:
    """Number and share of accounts holding a card and holding a loan."""
    with_card = accounts_with_card(disp, card).withColumn("has_card", F.lit(True))
    with_loan = loan.select("account_id").distinct().withColumn("has_loan", F.lit(True))
    t = (account.select("account_id")
         .join(with_card, "account_id", "left").join(with_loan, "account_id", "left")
         .agg(F.count(F.lit(1)).alias("n_accounts"),
              F.count_if(F.col("has_card").isNotNull()).alias("n_with_card"),
              F.count_if(F.col("has_loan").isNotNull()).alias("n_with_loan")))
    return t.select("n_accounts", "n_with_card", C.pct("n_with_card", "n_accounts").alias("pct_with_card"),
                    "n_with_loan", C.pct("n_with_loan", "n_accounts").alias("pct_with_loan"))


def counterparty_coverage(postings: DataFrame) -> DataFrame:
    """How often postings name a counterparty bank and account, and how many banks appear."""
    bank = F.nullif(C.trim_spaces("bank"), F.lit(""))
    t = postings.agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count_if(F.col("bank").isNull()).alias("n_bank_null"),
                     F.count_if(F.col("account").isNull()).alias("n_account_null"),
                     F.count(bank).alias("n_with_bank"),
                     F.count_distinct(bank).alias("n_banks"))
    return t.select("n_rows", C.pct("n_bank_null", "n_rows").alias("pct_bank_null"),
                    C.pct("n_account_null", "n_rows").alias("pct_account_null"), "n_with_bank", "n_banks")


def cross_sell_targets(dim_account: DataFrame, disp: DataFrame, card: DataFrame, loan: DataFrame) -> DataFrame:
    """Active, well-funded accounts without any card: candidates for a card offer."""
    targets = dim_account.where((F.col("risk_segment_code") == "ACTIVE")
                                & F.col("balance_tier_code").isin("VERY_HIGH", "HIGH"))
    no_card = targets.join(accounts_with_card(disp, card), "account_id", "left_anti")
    loans = loan.select("account_id").distinct().withColumn("has_loan", F.lit(True))
    owners = (disp.where(F.col("type") == "OWNER").groupBy("account_id")
              .agg(F.min("client_id").alias("owner_client_id")))
    return (no_card.join(loans, "account_id", "left").join(owners, "account_id", "left")
            .select("account_id", "balance_tier_code", "current_balance",
                    F.coalesce("has_loan", F.lit(False)).alias("has_loan"), "owner_client_id"))


def outflow_by_counterparty_bank(dim_account: DataFrame, postings: DataFrame,
                                 config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Transfers out of accounts with a declining balance in the last four months, per receiving bank.

    ``postings`` are distinct raw postings with a decoded ``trans_date``.
    """
    start = F.add_months(F.lit(config.as_of_month), -config.declining_months)
    declining = dim_account.where(F.col("risk_reason_code") == "DECLINING").select("account_id")
    out = (postings.where((F.col("operation") == "PREVOD NA UCET")
                          & (F.col("trans_date") >= start) & (F.col("trans_date") <= F.lit(config.as_of)))
           .join(declining, "account_id", "left_semi"))
    per_bank = out.groupBy(F.nullif(C.trim_spaces("bank"), F.lit("")).alias("bank")).agg(
        F.count_distinct("account_id").alias("n_accounts"),
        F.count(F.lit(1)).alias("n_transfers"),
        F.sum("amount").cast(MONEY_SUM).alias("amount_out"))
    return per_bank.select("bank", "n_accounts", "n_transfers", "amount_out",
                           C.pct("amount_out", F.sum("amount_out").over(Window.partitionBy())).alias("pct_amount"))


def opening_cohort_retention(dim_account: DataFrame, monthly: DataFrame,
                             config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of each opening-year cohort still posting in each later year."""
    last_year = config.as_of.year
    cohorts = (dim_account.where(F.col("opened_year") <= last_year)
               .groupBy(F.col("opened_year").alias("cohort_year")).agg(F.count(F.lit(1)).alias("n_accounts")))
    years = cohorts.select("cohort_year", "n_accounts",
                           F.explode(F.sequence("cohort_year", F.lit(last_year))).alias("year"))
    active = (monthly.where(F.col("n_transactions") > 0)
              .select("account_id", F.year("month_start").alias("year")).distinct()
              .join(dim_account.select("account_id", F.col("opened_year").alias("cohort_year")), "account_id")
              .groupBy("cohort_year", "year").agg(F.count(F.lit(1)).alias("n_active")))
    n_active = F.coalesce("n_active", F.lit(0))
    return years.join(active, ["cohort_year", "year"], "left").select(
        F.col("cohort_year").cast("int"), F.col("year").cast("int"), "n_accounts",
        n_active.alias("n_active"), C.pct(n_active, "n_accounts").alias("retention_pct"))


def risk_segment_trend(monthly: DataFrame, config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Accounts and balance per risk segment at each month-end of the as-of year."""
    m = F.col("month_start")
    year_start = F.lit(config.as_of_month.replace(month=1))
    state = monthly_risk(monthly, config).where((m >= year_start) & (m <= F.lit(config.as_of_month)))
    return state.groupBy(m.alias("as_of_month"), "risk_segment_code").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.coalesce(F.sum("end_balance"), F.lit(0)).cast(MONEY_SUM).alias("balance"))


# Attributes a star slice can filter or group on, by the dimension that carries them.
SLICE_ATTRIBUTES = {
    "time": ("year", "month"),
    "client": ("gender", "age_band_code", "age_1998"),
    "account": ("risk_segment_code", "balance_tier_code", "risk_reason_code", "statement_frequency", "opened_year"),
    "district": ("region", "district_name"),
}


def star_slice(days: DataFrame, owner_links: DataFrame, dim_client: DataFrame, dim_account: DataFrame,
               dim_district: DataFrame, by=("year", "region", "risk_segment_code"),
               client_filter=None, account_filter=None, district_filter=None) -> DataFrame:
    """Postings, flows and distinct clients of the fact table, filtered on dimension
    attributes and grouped by any of ``SLICE_ATTRIBUTES``.

    ``days`` is the account-day summary; ``owner_links`` has one row per fact row a
    posting becomes (account_id, client_id, district_id). Postings are rolled up per
    account and time period first, so the star's joins run on account-level rows; only
    the dimensions a slice filters or groups on are joined. The 77-row district table is
    broadcast; it does not grow with the data.
    """
    by = list(by)
    known = {a for attrs in SLICE_ATTRIBUTES.values() for a in attrs}
    unknown = [b for b in by if b not in known]
    if unknown:
        raise ValueError(f"cannot group a star slice by {unknown}")
    period = [p for p in SLICE_ATTRIBUTES["time"] if p in by]
    rows = ledger_days.period_flows(days, *period).join(owner_links, "account_id")

    def needs(dim, filt):
        return filt is not None or any(b in SLICE_ATTRIBUTES[dim] for b in by)

    if needs("client", client_filter):
        clients = dim_client.where(client_filter) if client_filter is not None else dim_client
        keep = [c for c in SLICE_ATTRIBUTES["client"] if c in by]
        rows = rows.join(clients.select("client_id", *keep), "client_id")
    if needs("account", account_filter):
        accounts = dim_account.where(account_filter) if account_filter is not None else dim_account
        keep = [c for c in SLICE_ATTRIBUTES["account"] if c in by]
        rows = rows.join(accounts.select("account_id", *keep), "account_id")
    if needs("district", district_filter):
        districts = dim_district.where(district_filter) if district_filter is not None else dim_district
        keep = [c for c in SLICE_ATTRIBUTES["district"] if c in by]
        rows = rows.join(F.broadcast(districts.select("district_id", *keep)), "district_id")
    keys = [F.col(b).cast("int").alias(b) if b in ("year", "month") else F.col(b) for b in by]
    return rows.groupBy(*keys).agg(
        F.sum("n").alias("n_transactions"),
        F.sum("money_in").cast(MONEY_SUM).alias("money_in"),
        F.sum("money_out").cast(MONEY_SUM).alias("money_out"),
        F.sum("net_flow").cast(MONEY_SUM).alias("net_flow"),
        F.count_distinct("client_id").alias("n_clients"))


def star_integrity_checks(days: DataFrame, silver_disp: DataFrame, silver_account: DataFrame,
                          dim_account: DataFrame, monthly: DataFrame) -> DataFrame:
    """One pass/fail row per invariant of the star schema, with the size of any violation.

    ``days`` is the account-day summary of the ledger. Fact rows are counted as postings per
    account times the account's fact rows per posting, so the ledger is never joined to owners
    just to be counted.
    """
    per_account = days.groupBy("account_id").agg(F.sum("n").alias("n"))
    links = gold.link_multiplicity(silver_disp, silver_account)
    fact_rows = per_account.join(links, "account_id").agg(F.sum(F.col("n") * F.col("links")).alias("v"))
    trans_rows = per_account.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v"))
    owners = silver_disp.groupBy("account_id").agg(F.count(F.lit(1)).alias("k"))
    one_owner = (silver_account.select("account_id").join(owners, "account_id", "left")
                 .agg(F.count_if(F.coalesce("k", F.lit(0)) != 1).alias("v")))
    clients = (silver_disp.groupBy("client_id").agg(F.count(F.lit(1)).alias("k"))
               .agg(F.count_if(F.col("k") > 1).alias("v")))
    dim_ids = dim_account.groupBy("account_id").agg(F.count(F.lit(1)).alias("k"))
    risk_rows = dim_ids.agg(F.sum("k").alias("rows"), F.count_if(F.col("k") > 1).alias("twice"))
    acc_ids = silver_account.agg(F.count_distinct("account_id").alias("ids"))
    span = monthly.groupBy("account_id").agg(
        F.min("month_start").alias("lo"), F.max("month_start").alias("hi"),
        F.count_distinct("month_start").alias("k"))
    gaps = span.agg(F.sum(C.months_between_calendar("lo", "hi") + 1 - F.col("k")).alias("v"))
    t = (fact_rows.select(F.coalesce("v", F.lit(0)).alias("fact_rows"))
         .crossJoin(trans_rows.select(F.col("v").alias("trans_rows")))
         .crossJoin(one_owner.select(F.col("v").alias("one_owner")))
         .crossJoin(clients.select(F.col("v").alias("clients")))
         .crossJoin(risk_rows).crossJoin(acc_ids)
         .crossJoin(gaps.select(F.coalesce("v", F.lit(0)).alias("gaps"))))
    risk_v = F.abs(F.coalesce("rows", F.lit(0)) - F.col("ids")) + F.col("twice")
    checks = [("fact_rows_preserved", F.abs(F.col("fact_rows") - F.col("trans_rows"))),
              ("one_owner_per_account", F.col("one_owner")),
              ("owners_own_one_account", F.col("clients")),
              ("one_risk_row_per_account", risk_v),
              ("snapshot_gap_free", F.col("gaps"))]
    rows = t.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), v.cast("bigint").alias("violations")) for n, v in checks
    ])).alias("c")).select("c.*")
    return rows.select("check_name", (F.col("violations") == 0).alias("passed"), "violations")


def standing_order_coverage(postings: DataFrame, standing_order: DataFrame) -> DataFrame:
    """How much of the money leaving by transfer follows a standing order, per receiving bank.

    ``postings`` are distinct raw postings. A transfer out ('PREVOD NA UCET') is covered when
    its account has a standing order to the same destination: the same bank (both trimmed
    of spaces) and counterparty account; amounts of such payments vary from month to month.
    Orders are reduced to distinct destinations first, so a repeated order never counts a
    transfer twice; transfers are summed per account and destination before they meet them.
    """
    bank = F.nullif(C.trim_spaces("bank"), F.lit(""))
    transfers = postings.where(F.col("operation") == "PREVOD NA UCET").select(
        "account_id", bank.alias("bank"), F.col("account").alias("account_to"), "amount").groupBy("account_id", "bank", "account_to").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    orders = standing_order.select(
        "account_id", F.nullif(C.trim_spaces("bank_to"), F.lit("")).alias("bank"), "account_to",
        F.lit(True).alias("covered")).distinct()
    flagged = transfers.join(orders, ["account_id", "bank", "account_to"], "left")
    is_covered = F.col("covered").isNotNull()
    per_bank = flagged.groupBy("bank").agg(
        F.sum("n").alias("n_transfers"), F.coalesce(F.sum(F.when(is_covered, F.col("n"))), F.lit(0)).alias("n_covered"),
        F.sum("amount").cast(MONEY_SUM).alias("amount_out"),
        F.coalesce(F.sum(F.when(is_covered, F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias("amount_covered"))
    return per_bank.select("bank", "n_transfers", "n_covered", C.pct("n_covered", "n_transfers").alias("pct_covered"),
                           "amount_out", "amount_covered",
                           C.pct("amount_covered", "amount_out").alias("pct_amount_covered"))


def standing_order_lapse(postings: DataFrame, standing_order: DataFrame,
                         config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Standing-order destinations an account paid in the year before its last three months
    but not in those months: payments moved elsewhere, an early sign of leaving.

    ``postings`` are distinct raw postings with a decoded ``trans_date``. Destinations are
    (bank trimmed of spaces, counterparty account) of the account's orders; transfers out
    are matched to them by account and destination.
    """
    recent_start = F.add_months(F.lit(config.as_of_month), -(config.declining_months - 1))
    before_start = F.add_months(recent_start, -12)
    d = F.col("trans_date")
    transfers = postings.where((F.col("operation") == "PREVOD NA UCET") & (d >= before_start)
                               & (d <= F.lit(config.as_of))).select(
        "account_id", F.nullif(C.trim_spaces("bank"), F.lit("")).alias("bank"),
        F.col("account").alias("account_to"), "trans_date")
    orders = standing_order.select(
        "account_id", F.nullif(C.trim_spaces("bank_to"), F.lit("")).alias("bank"), "account_to").distinct()
    per_destination = transfers.join(orders, ["account_id", "bank", "account_to"]).groupBy(
        "account_id", "bank", "account_to").agg(
        F.count_if(d < recent_start).alias("n_before"), F.count_if(d >= recent_start).alias("n_recent"),
        F.max(d).alias("last_transfer_date"))
    return per_destination.where((F.col("n_before") > 0) & (F.col("n_recent") == 0)).select(
        "account_id", "bank", "account_to", "n_before", "last_transfer_date")


def counterparty_bank_shift(postings: DataFrame, config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Money sent by transfer to each receiving bank in the as-of year and the year before,
    each bank's share of that year's transfers, and the change in share (percentage points).

    ``postings`` are distinct raw postings with a decoded ``trans_date``; banks are trimmed of
    spaces, blank as NULL. One aggregation per bank, then a window over the banks.
    """
    year = F.year("trans_date")
    current, prior = config.as_of.year, config.as_of.year - 1
    out = postings.where((F.col("operation") == "PREVOD NA UCET") & year.isin(prior, current)
                         & (F.col("trans_date") <= F.lit(config.as_of)))
    per_bank = out.groupBy(F.nullif(C.trim_spaces("bank"), F.lit("")).alias("bank")).agg(
        F.coalesce(F.sum(F.when(year == prior, F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias("amount_prior"),
        F.coalesce(F.sum(F.when(year == current, F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias("amount_current"),
        F.count_distinct(F.when(year == current, F.col("account_id"))).alias("n_accounts_current"))
    everything = Window.partitionBy()
    share_prior = C.pct("amount_prior", F.sum("amount_prior").over(everything))
    share_current = C.pct("amount_current", F.sum("amount_current").over(everything))
    return per_bank.select("bank", "amount_prior", "amount_current", "n_accounts_current",
                           share_prior.alias("share_prior_pct"), share_current.alias("share_current_pct"),
                           (share_current - share_prior).alias("share_change_pp"))


def account_bank_shift(postings: DataFrame, config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Accounts whose main receiving bank (most money sent by transfer) differs between the
    year before the as-of year and the as-of year; ties go to the smaller bank code.

    Amounts are summed per (account, bank, year) first, combining map-side, so a hot
    account reaches the next step as a handful of rows.
    """
    year = F.year("trans_date")
    current, prior = config.as_of.year, config.as_of.year - 1
    bank = F.nullif(C.trim_spaces("bank"), F.lit(""))
    out = postings.where((F.col("operation") == "PREVOD NA UCET") & year.isin(prior, current)
                         & (F.col("trans_date") <= F.lit(config.as_of)) & bank.isNotNull())
    per_bank = out.groupBy("account_id", year.alias("year"), bank.alias("bank")).agg(
        F.sum("amount").alias("amount"))
    per_year = per_bank.groupBy("account_id", "year").agg(
        F.min_by("bank", F.struct((-F.col("amount")).alias("neg"), F.col("bank"))).alias("main_bank"),
        F.max("amount").cast(MONEY_SUM).alias("main_amount"))
    pivot = per_year.groupBy("account_id").agg(
        F.max(F.when(F.col("year") == prior, F.col("main_bank"))).alias("main_bank_prior"),
        F.max(F.when(F.col("year") == prior, F.col("main_amount"))).alias("main_amount_prior"),
        F.max(F.when(F.col("year") == current, F.col("main_bank"))).alias("main_bank_current"),
        F.max(F.when(F.col("year") == current, F.col("main_amount"))).alias("main_amount_current"))
    return pivot.where(F.col("main_bank_prior").isNotNull() & F.col("main_bank_current").isNotNull()
                       & (F.col("main_bank_prior") != F.col("main_bank_current")))
