"""The loan default model: features known at the grant only, scores for running loans, quality on unseen loans."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import credit
from ledgerlens.plans import outlook
from ledgerlens.plans.model import LedgerModel
from ledgerlens.schemas import RAW_SCHEMAS
from tests.conftest import scale_dir


def _model(spark, loans, postings):
    """Invented loans (loan_id, status) of accounts with the same number; postings (account_id, yymmdd, amount, balance)."""
    trans = [(i, a, d, "PRIJEM", "VKLAD", Decimal(m), Decimal(b), None, None, None, dt.datetime(1999, 1, 1)) for i, (a, d, m, b) in enumerate(postings)]
    district = (1, "a", "b", 1, 1, 1, 1, 1, 1, 1.0, 9000, "1", 2.0, 1, "1", 1)
    raw = {"trans": spark.createDataFrame(trans, RAW_SCHEMAS["trans"]), "district": spark.createDataFrame([district], RAW_SCHEMAS["district"]),
           "loan": spark.createDataFrame([(i, i, 970601, Decimal(12000), 12, Decimal(1000), s) for i, s in loans], RAW_SCHEMAS["loan"]),
           "bank_account": spark.createDataFrame([(i, 1, None, 960101) for i, _ in loans], RAW_SCHEMAS["bank_account"])}
    m = LedgerModel(spark, raw)
    return credit.loan_features(raw["loan"], m.ledger_days, m.silver_account, m.silver_district)


def test_postings_after_the_grant_change_nothing(spark):
    loans, past = [(1, "A"), (2, "D")], [(1, 970101, 2500, 2500), (1, 970301, 500, 3000)]
    rows = lambda df: sorted(map(tuple, df.collect()))
    features = _model(spark, loans, past)
    assert rows(features) == rows(_model(spark, loans, past + [(1, 970601, 9, -5), (2, 980101, 10**6, 10**6)]))
    first, second = features.orderBy("loan_id").collect()
    assert (first.defaulted, first.history_months, first.burden) == (0, 5, pytest.approx(1000 / (3000 / 5)))
    assert (second.defaulted, second.history_months, second.burden, second.avg_salary) == (1, 0, 0, 9000)


def test_poor_accounts_score_higher(spark):
    rng = random.Random(2)
    loans = [(i, rng.choice("BD" if i % 3 == 0 else "AC")) for i in range(240)]
    postings = [(i, 970101 + 100 * k, 300 if i % 3 == 0 and rng.random() < 0.9 else 9000, rng.randrange(50, 5000)) for i, _ in loans for k in range(4)]
    scored = credit.score_running_loans(_model(spark, loans, postings)).collect()
    assert {r.loan_id for r in scored} == {i for i, s in loans if s in "CD"}
    bad, good = ([r.default_probability for r in scored if r.status == s] for s in "DC")
    assert sum(bad) / len(bad) > 0.6 > 0.3 > sum(good) / len(good)
    assert 0.9 < scored[0].auc_low <= scored[0].held_out_auc <= scored[0].auc_high <= 1


def test_too_few_outcomes_give_no_score(spark):
    for loans in ([], [(1, "C")], [(1, "C"), (2, "D")]):
        got = credit.score_running_loans(_model(spark, loans, [])).collect()
        assert [(r.default_probability, r.held_out_auc) for r in got] == [(None, None)] * len(loans)


def test_every_running_loan_has_a_score(spark):
    got = outlook.loan_default_model(spark, scale_dir("sf0.1"))
    running = spark.read.parquet(f"{scale_dir('sf0.1')}/loan.parquet").where(F.col("status").isin("C", "D"))
    assert got.where("default_probability between 0 and 1").select("loan_id").exceptAll(running.select("loan_id")).isEmpty()
    assert got.count() == running.count() and got.first().held_out_auc is not None
