"""Silver to gold: the star schema (two facts, four dimensions) and the account risk model.

Scale notes
-----------
* The ledger is the only large input. The snapshot and the risk model read it through
  the account-day summary (:mod:`ledgerlens.operators.ledger_days`): one hash
  aggregation on trans_id drops re-deliveries, one per (account, day) sums postings.
* ``fact_account_monthly`` rolls the summary up per (account, month) *before* meeting the
  owner links, and multiplies the additive measures by the account's number of owner
  rows. This equals aggregating the fact table row by row (an account with two owners
  counts twice) without ever materialising the owner fan-out of the ledger.
* A hot account (a clearing account may hold a third of all postings) only ever meets a
  partial aggregate: its rows are combined map-side into at most one row per day and
  task before any shuffle keyed on the account.
* Windows partition by account over at most one row per active month, and the silent
  months of the snapshot are generated after that shuffle; no window runs over raw
  postings.
* ``fact_transaction`` is the one place the ledger is joined row by row (it must list
  each posting with its owner); hot accounts there are salted across several join keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, LedgerConfig
from ledgerlens.functions import codes
from ledgerlens.functions import columns as C
from ledgerlens.operators import ledger_days

MONEY_SUM = "decimal(28,2)"


def dim_date(spark, config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per calendar day, both ends included, with the parts reports group by."""
    days = spark.range(1).select(F.explode(F.sequence(
        F.lit(config.calendar_start), F.lit(config.calendar_end), F.expr("INTERVAL 1 DAY"))).alias("date"))
    d = F.col("date")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "yyyyMM").cast("int").alias("year_month"),
        F.date_format(d, "yyyy-MM").alias("year_month_label"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    )


def dim_district(silver_district: DataFrame) -> DataFrame:
    """The district dimension is the cleaned district table, NULLs included."""
    return silver_district.select(
        "district_id", "district_name", "region", "population", "n_cities", "urban_ratio_pct",
        "avg_salary", "unemployment_95", "unemployment_96", "entrepreneurs_per_1000",
        "crimes_95", "crimes_96")


def dim_client(silver_client: DataFrame, silver_disp: DataFrame,
               config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Account owners with their age at the as-of year (calendar years) and age band.

    A semi join keeps each owner once even when they own several accounts.
    """
    owners = silver_disp.select("client_id")
    age = (F.lit(config.as_of.year) - F.year("birth_date")).cast("int")
    band = C.age_band_code(F.col("age_1998"))
    return (silver_client.join(owners, "client_id", "left_semi")
            .select("client_id", "gender", "birth_date", age.alias("age_1998"))
            .withColumn("age_band_code", band)
            .select("client_id", "gender", "birth_date", "age_1998",
                    C.label_for("age_band_code", codes.AGE_BANDS).alias("age_band"),
                    "age_band_code"))


def owner_accounts(silver_disp: DataFrame, silver_account: DataFrame) -> DataFrame:
    """Owner links with the account's district: one row per (owner row, account row)."""
    return silver_disp.select("account_id", "client_id").join(
        silver_account.select("account_id", "district_id"), "account_id", "inner")


def hot_keys(df: DataFrame, key: str, share: float = 0.001, fraction: float = 0.01, seed: int = 17) -> list:
    """Keys holding more than ``share`` of the rows, estimated from a ``fraction`` sample of
    the key column. There are fewer than 1 / ``share`` such keys, which bounds the list.
    The sample only decides how work is split; no result is computed from it."""
    sample = df.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    n = sample.count()
    if n == 0:
        return []
    rows = (sample.groupBy(key).agg(F.count(F.lit(1)).alias("k"))
            .where(F.col("k") > share * n).collect())
    return [r[key] for r in rows]


def fact_transaction(silver_trans: DataFrame, silver_disp: DataFrame,
                     silver_account: DataFrame, hot_accounts=(), salts: int = 32) -> DataFrame:
    """Postings with their owner, the account's district and a signed amount.

    The two small sides are joined first, so the ledger takes part in one join only.
    Postings of accounts without an owner, or unknown accounts, drop out.

    ``hot_accounts`` (see :func:`hot_keys`) are split across ``salts`` join keys: their
    postings take a salt from their trans_id and their few owner rows are repeated once
    per salt, so no join task receives a whole hot account.
    """
    owners = owner_accounts(silver_disp, silver_account)
    if hot_accounts:
        hot = F.broadcast(silver_trans.sparkSession.createDataFrame(
            [(k, True) for k in hot_accounts], "account_id long, _hot boolean"))
        silver_trans = silver_trans.join(hot, "account_id", "left").withColumn(
            "_salt", F.when(F.col("_hot"), F.pmod(F.col("trans_id"), F.lit(salts))).otherwise(F.lit(0)).cast("bigint"))
        owners = owners.join(hot, "account_id", "left").withColumn(
            "_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint")))
                               .otherwise(F.array(F.lit(0).cast("bigint"))))).drop("_hot")
        joined = silver_trans.drop("_hot").join(owners, ["account_id", "_salt"], "inner")
    else:
        joined = silver_trans.join(owners, "account_id", "inner")
    return joined.select(
        "trans_id", "trans_date", "account_id", "client_id", "district_id", "direction",
        "operation", "purpose", "amount",
        C.signed_amount("direction", "amount").alias("signed_amount"),
        "balance")


def link_multiplicity(silver_disp: DataFrame, silver_account: DataFrame) -> DataFrame:
    """Fact rows each posting of an account becomes: owner rows × account rows (0: dropped)."""
    owners = silver_disp.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_owner_rows"))
    accounts = silver_account.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_account_rows"))
    return owners.join(accounts, "account_id").select(
        "account_id", (F.col("n_owner_rows") * F.col("n_account_rows")).alias("links"))


SNAPSHOT_COLUMNS = ["account_id", "month_start", "n_transactions", "money_in", "money_out", "net_flow",
                    "n_penalty", "had_negative_balance", "end_balance", "is_inactive_month"]


def _months(start, end):
    """Months from start to end inclusive; empty when end is before start."""
    return F.when(end >= start, F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>"))


def fact_account_monthly(days: DataFrame, silver_disp: DataFrame,
                         silver_account: DataFrame, config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Gap-free monthly snapshot from each account's opening month to the calendar's end.

    ``days`` is the account-day summary of the clean ledger (:mod:`ledger_days`).
    Silent months keep the last known month-end balance (0 before the first posting)
    and are flagged inactive; postings outside the grid are ignored.

    Only sparse rows are shuffled: monthly activity (already scaled to fact rows) meets
    its account on account_id, a window orders each account's active months, and the
    silent months are generated after the shuffle, between one active month and the
    next. The account-by-month grid is never joined or shuffled.
    """
    last = F.lit(config.last_month)
    accounts = (silver_account.where("opened_date is not null")
                .select("account_id", F.greatest(F.trunc("opened_date", "month"),
                                                 F.lit(config.first_month)).alias("grid_start"))
                .where(F.col("grid_start") <= last))
    links = link_multiplicity(silver_disp, silver_account)
    k = F.col("links")
    activity = ledger_days.monthly_from_days(days).join(links, "account_id").select(
        "account_id", F.col("month_start").alias("active_month"),
        (F.col("n_transactions") * k).alias("n_transactions"),
        (F.col("money_in") * k).cast(MONEY_SUM).alias("money_in"),
        (F.col("money_out") * k).cast(MONEY_SUM).alias("money_out"),
        (F.col("net_flow") * k).cast(MONEY_SUM).alias("net_flow"),
        (F.col("n_penalty") * k).alias("n_penalty"),
        "had_negative_balance", F.col("end_balance").alias("end_balance_raw"))
    cells = accounts.join(activity, "account_id", "left")
    in_grid = F.col("active_month").between(F.col("grid_start"), last)
    measures = ["n_transactions", "money_in", "money_out", "net_flow", "n_penalty", "had_negative_balance",
                "end_balance_raw"]
    cells = cells.select("account_id", "grid_start",
                         F.when(in_grid, F.col("active_month")).alias("active_month"),
                         *[F.when(in_grid, F.col(c)).alias(c) for c in measures])
    by_month = Window.partitionBy("account_id").orderBy(F.col("active_month").asc_nulls_first())
    whole = by_month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    later = by_month.rowsBetween(1, Window.unboundedFollowing)
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = cells.select(
        "*",
        F.row_number().over(by_month).alias("_rn"),
        F.min("active_month").over(whole).alias("_first_active"),
        F.min("active_month").over(later).alias("_next_active"),
        F.last("end_balance_raw", ignorenulls=True).over(so_far).alias("_carried"))
    before_first = F.when(F.col("_rn") == 1, _months(
        F.col("grid_start"), F.coalesce(F.add_months("_first_active", -1), last))).otherwise(
        F.array().cast("array<date>"))
    from_active = F.when(F.col("active_month").isNotNull(), _months(
        F.col("active_month"), F.coalesce(F.add_months("_next_active", -1), last))).otherwise(
        F.array().cast("array<date>"))
    months = F.concat(F.transform(before_first, lambda m: F.struct(m.alias("m"), F.lit(False).alias("own"))),
                      F.transform(from_active, lambda m: F.struct(m.alias("m"), F.lit(True).alias("own"))))
    rows = cells.select("*", F.explode(months).alias("g"))
    active = F.coalesce(F.col("g.m") == F.col("active_month"), F.lit(False))

    def measure(c, zero=0):
        return F.when(active, F.col(c)).otherwise(F.lit(zero))

    balance = F.when(F.col("g.own"), F.coalesce("_carried", F.lit(0))).otherwise(F.lit(0))
    return rows.select(
        "account_id", F.col("g.m").alias("month_start"),
        measure("n_transactions").cast("bigint").alias("n_transactions"),
        measure("money_in").cast(MONEY_SUM).alias("money_in"),
        measure("money_out").cast(MONEY_SUM).alias("money_out"),
        measure("net_flow").cast(MONEY_SUM).alias("net_flow"),
        measure("n_penalty").cast("bigint").alias("n_penalty"),
        measure("had_negative_balance").cast("int").alias("had_negative_balance"),
        balance.cast("decimal(18,2)").alias("end_balance"),
        (~active).alias("is_inactive_month"))


def declining_streak(months: int = 3) -> Column:
    """t0 < t1 < ... < t{months}: strict drops over the latest balances, under SQL
    three-valued logic (NULL or false with a short history)."""
    cond = None
    for i in range(months):
        step = F.col(f"t{i}") < F.col(f"t{i + 1}")
        cond = step if cond is None else cond & step
    return cond


RISK_FEATURE_COLUMNS = [
    "account_id", "last_transaction_month", "months_inactive", "current_balance",
    "balance_declining_3m", "tenure_months", "penalty_count"]


def accounts_with_features(silver_account: DataFrame, monthly: DataFrame,
                           config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every account row with its risk features at the as-of month.

    One aggregation over the snapshot, which is gap-free and ends at the same month for
    every account, so the four latest month-end balances are those of the as-of month
    and the three months before it (NULL before the account opened).
    """
    anchor = min(config.as_of_month, config.last_month)
    m = F.col("month_start")
    snap = monthly.where(m <= F.lit(anchor))
    recent = [F.max(F.when(m == F.add_months(F.lit(anchor), -i), F.col("end_balance"))).alias(f"t{i}")
              for i in range(config.declining_months + 1)]
    feats = snap.groupBy("account_id").agg(
        F.max(F.when(F.col("n_transactions") > 0, m)).alias("last_transaction_month"),
        F.max_by("end_balance", m).alias("current_balance"),
        F.sum("n_penalty").alias("penalty_count"),
        *recent)
    declining = declining_streak(config.declining_months)
    as_of = F.lit(config.as_of)
    return (silver_account.join(feats, "account_id", "left")
            .select(*silver_account.columns,
                    "last_transaction_month",
                    C.months_between_calendar("last_transaction_month", as_of).alias("months_inactive"),
                    F.col("current_balance").cast("decimal(18,2)").alias("current_balance"),
                    declining.alias("balance_declining_3m"),
                    C.months_between_calendar("opened_date", as_of).alias("tenure_months"),
                    F.coalesce("penalty_count", F.lit(0)).cast("bigint").alias("penalty_count")))


def account_risk_features(silver_account: DataFrame, monthly: DataFrame,
                          config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per account at the as-of month: last active month, silence, balance, decline,
    tenure and penalty count; one row per account, NULLs where it has no snapshot."""
    return accounts_with_features(silver_account, monthly, config).select(*RISK_FEATURE_COLUMNS)


def label_risk(features: DataFrame, config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add segment, tier and reason codes and their report labels."""
    seg = C.risk_segment_code("months_inactive", "balance_declining_3m", config)
    tier = C.balance_tier_code("current_balance", config)
    reason = C.risk_reason_code("months_inactive", "balance_declining_3m", config)
    return (features
            .withColumn("risk_segment_code", seg)
            .withColumn("balance_tier_code", tier)
            .withColumn("risk_reason_code", reason)
            .withColumn("risk_segment", C.label_for("risk_segment_code", codes.RISK_SEGMENTS))
            .withColumn("balance_tier", C.label_for("balance_tier_code", codes.BALANCE_TIERS))
            .withColumn("risk_reason", C.label_for("risk_reason_code", codes.RISK_REASONS)))


DIM_ACCOUNT_COLUMNS = [
    "account_id", "district_id", "statement_frequency", "opened_date", "opened_year",
    "last_transaction_month", "months_inactive", "current_balance", "balance_declining_3m",
    "tenure_months", "penalty_count", "risk_segment", "risk_segment_code", "balance_tier",
    "balance_tier_code", "risk_reason", "risk_reason_code"]


def dim_account(silver_account: DataFrame, monthly: DataFrame,
                config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every account with its opening year, risk features and the three labels."""
    base = accounts_with_features(silver_account, monthly, config)
    return label_risk(base.withColumn("opened_year", F.year("opened_date")), config).select(*DIM_ACCOUNT_COLUMNS)
