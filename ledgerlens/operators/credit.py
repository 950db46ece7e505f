"""Loan default: which loans go unpaid, learned from what was known on the day they were granted.

A loan counts as defaulted if it ended unpaid or is running in arrears. Features come from the account's
postings before the grant, the loan's terms and the branch district; later postings are never used, and
neither are age and gender. Loans are dealt into folds by a hash of their id. Each fold is scored by a
logistic regression fitted to the other folds, so no loan's own outcome is in its score, and the
quality measured on all of them is that of unseen loans. With few defaults that figure is uncertain;
its interval comes with it.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, LedgerConfig
from ledgerlens.functions import columns as C
from ledgerlens.sources.workspace import shared_dir

DEFAULTED, RUNNING = ("B", "D"), ("C", "D")
FEATURES = ["log_amount", "duration", "log_instalment", "burden", "history_months", "postings_a_month", "log_money_in",
            "spent_share", "log_balance", "log_lowest", "overdrawn_days", "penalties", "unemployment_96", "avg_salary"]


def _log(c):
    """A logarithm that takes any amount: large ones are drawn together, the sign stays."""
    c = F.coalesce(c, F.lit(0)).cast("double")
    return F.signum(c) * F.log1p(F.abs(c))


def loan_features(loan: DataFrame, days: DataFrame, silver_account: DataFrame, silver_district: DataFrame,
                  config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """(loan_id, account_id, status, granted, defaulted, FEATURES) for every loan. ``days`` is the account-day
    summary of the ledger; only days before the grant count. What is missing is 0."""
    loans = loan.select("loan_id", "account_id", "status", "amount", "duration", "payments", C.parse_yymmdd("date", config).alias("granted"))
    before = loans.select("loan_id", "account_id", "granted").join(days, "account_id").where(F.col("trans_date") < F.col("granted"))
    history = before.groupBy("loan_id").agg(
        F.min("trans_date").alias("since"), F.sum("n").alias("n"), F.sum("money_in").alias("money_in"), F.sum("money_out").alias("money_out"),
        F.max_by("last_balance", "trans_date").alias("balance"), F.min("last_balance").alias("lowest"),
        F.sum("had_negative_balance").alias("overdrawn_days"), F.sum("n_penalty").alias("penalties"))
    home = silver_account.select("account_id", "district_id").dropDuplicates(["account_id"]).join(
        silver_district.select("district_id", "unemployment_96", "avg_salary"), "district_id")
    months = F.greatest(F.lit(1.0), F.months_between("granted", "since"))
    monthly_in = F.col("money_in").cast("double") / months
    instalment = F.col("payments").cast("double")
    # Without income the share has no bound; without any posting it is unknown, and counts as zero like the other features.
    share_of_income = lambda share: F.when(F.col("n").isNotNull(), F.least(F.lit(5.0), share))
    features = {
        "log_amount": _log(F.col("amount")), "duration": F.col("duration"), "log_instalment": _log(instalment),
        "burden": share_of_income(F.try_divide(instalment, monthly_in)), "history_months": F.months_between("granted", "since"),
        "postings_a_month": F.col("n") / months, "log_money_in": _log(monthly_in),
        "spent_share": share_of_income(F.try_divide(F.col("money_out").cast("double"), F.col("money_in").cast("double"))),
        "log_balance": _log(F.col("balance")), "log_lowest": _log(F.col("lowest")), "overdrawn_days": F.col("overdrawn_days"),
        "penalties": F.col("penalties"), "unemployment_96": F.col("unemployment_96"), "avg_salary": F.col("avg_salary")}
    return loans.join(history, "loan_id", "left").join(home, "account_id", "left").select(
        "loan_id", "account_id", "status", "granted", F.col("status").isin(*DEFAULTED).cast("double").alias("defaulted"),
        *[F.coalesce(features[c].cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def held_out_scores(features: DataFrame, folds: int = 5) -> DataFrame:
    """``features`` without its feature columns, and ``probability`` of default from the loans of other
    folds; NULL where these don't hold both outcomes."""
    shared_dir(features.sparkSession)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="vector").transform(
        features.withColumn("fold", F.pmod(F.xxhash64("loan_id"), F.lit(folds)))).drop(*FEATURES).checkpoint()
    outcomes = {(r.fold, r.defaulted) for r in rows.select("fold", "defaulted").distinct().collect()}
    scored = None
    for fold in range(folds):
        held_out = rows.where(F.col("fold") == fold)
        if len({outcome for f, outcome in outcomes if f != fold}) == 2:
            model = LogisticRegression(featuresCol="vector", labelCol="defaulted", regParam=0.02).fit(rows.where(F.col("fold") != fold))
            held_out = model.transform(held_out).withColumn("probability", vector_to_array("probability")[1]).drop("rawPrediction", "prediction")
        else:
            held_out = held_out.withColumn("probability", F.lit(None).cast("double"))
        scored = held_out if scored is None else scored.unionByName(held_out)
    return scored.drop("vector", "fold")


def ranking_quality(scored: DataFrame) -> tuple[float | None, float | None]:
    """How often a defaulted loan scores above a paid one, and the standard error of that share (after
    Hanley and McNeil); None without loans of both kinds."""
    known = scored.where("probability is not null").cache()
    try:
        n = {r.defaulted: r["count"] for r in known.groupBy("defaulted").count().collect()}
        if len(n) < 2:
            return None, None
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="defaulted", numBins=0).evaluate(known)
    finally:
        known.unpersist()
    bad, good = n[1.0], n[0.0]
    q1, q2 = auc / (2 - auc), 2 * auc * auc / (1 + auc)
    return auc, math.sqrt(max(0.0, auc * (1 - auc) + (bad - 1) * (q1 - auc * auc) + (good - 1) * (q2 - auc * auc)) / (bad * good))


def score_running_loans(features: DataFrame, folds: int = 5) -> DataFrame:
    """One row per running loan: its probability of default, and how far such scores can be trusted:
    auc on loans not learned from, with the ends of its 95% interval."""
    scored = held_out_scores(features, folds)
    auc, error = ranking_quality(scored)
    number = lambda v: F.lit(v).cast("double")
    low, high = (None, None) if auc is None else (max(0.0, auc - 1.96 * error), min(1.0, auc + 1.96 * error))
    return scored.where(F.col("status").isin(*RUNNING)).select(
        "loan_id", "account_id", "status", "granted", F.col("probability").alias("default_probability"),
        number(auc).alias("held_out_auc"), number(low).alias("auc_low"), number(high).alias("auc_high"))
