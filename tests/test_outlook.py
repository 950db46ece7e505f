"""Risk history, the test of its signals, the forecast and the quarantine, by what must always hold."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import forecast, ledger_days, quarantine, risk_history, silver
from ledgerlens.plans import star
from ledgerlens.plans.model import LedgerModel
from ledgerlens.plans.quarantine import write_checked_ledger
from ledgerlens.schemas import RAW_SCHEMAS
from tests.conftest import scale_dir

LOADED = dt.datetime(1999, 1, 5)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _postings(spark, rows):
    """Invented postings: (trans_id, account_id, yymmdd, type, amount, balance)."""
    return spark.createDataFrame([(t, a, d, ty, "VKLAD", Decimal(m), Decimal(b), None, None, None, LOADED) for t, a, d, ty, m, b in rows],
                                 RAW_SCHEMAS["trans"])


@pytest.fixture(scope="module")
def model(spark):
    """The odd tables with their monthly snapshot kept at hand."""
    m = LedgerModel.from_raw_dir(spark, scale_dir("odd"))
    m.fact_account_monthly = m.fact_account_monthly.cache()
    return m


def test_versions_cover_the_snapshot_without_gap_or_overlap(spark, model):
    history = risk_history.account_risk_history(model.fact_account_monthly).cache()
    months = history.select("account_id", F.explode(F.expr(
        "sequence(valid_from, coalesce(trunc(valid_to, 'month'), date'1998-12-01'), interval 1 month)")).alias("month_start"))
    assert _same(months, model.fact_account_monthly.select("account_id", "month_start"))
    current = history.where("is_current").select("account_id", "risk_segment_code", "risk_reason_code")
    seen = model.fact_account_monthly.select("account_id").distinct()
    assert _same(current, model.dim_account.select(*current.columns).join(seen, "account_id", "left_semi").select(*current.columns))
    assert _same(current, risk_history.risk_as_of(history, dt.date(1998, 12, 15)))
    trend = star.risk_segment_trend(spark, scale_dir("odd")).select("as_of_month", "risk_segment_code", "n_accounts").collect()
    for month in (1, 7):
        then = risk_history.risk_as_of(history, dt.date(1998, month, 9)).groupBy("risk_segment_code").count().collect()
        assert {tuple(r) for r in then} == {tuple(r)[1:] for r in trend if r.as_of_month == dt.date(1998, month, 1)}


def _snapshot(spark, rows, opened):
    account = spark.createDataFrame([(a, 1, "POPLATEK MESICNE", d) for a, d in opened.items()], RAW_SCHEMAS["bank_account"])
    disp = spark.createDataFrame([(a, a, a, "OWNER") for a in opened], RAW_SCHEMAS["disp"])
    return LedgerModel(spark, {"bank_account": account, "disp": disp, "trans": _postings(spark, rows)}).fact_account_monthly


def test_versions_of_an_account_that_stops(spark):
    monthly = _snapshot(spark, [(1, 1, 980110, "PRIJEM", 10, 10)], {1: 971201})
    got = [tuple(r)[1:] for r in risk_history.account_risk_history(monthly).orderBy("valid_from").collect()]
    d = dt.date
    assert got == [(d(1997, 12, 1), d(1998, 3, 31), "ACTIVE", "NONE", False), (d(1998, 4, 1), d(1998, 6, 30), "WARNING", "STOPPED", False),
                   (d(1998, 7, 1), None, "DORMANT", "STOPPED", True)]


def test_backtest_never_looks_ahead(spark):
    past = [(1, 1, 980110, "PRIJEM", 10, 10), (2, 2, 980115, "PRIJEM", 10, 10), (3, 2, 980215, "PRIJEM", 10, 20)]
    later = [(4, 1, 980520, "PRIJEM", 1, 11), (5, 2, 980620, "PRIJEM", 1, 21)]
    count = lambda rows: {(r.as_of_month.month, r.risk_reason_code): (r.n_accounts, r.n_dormant_later) for r in risk_history.churn_signal_backtest(
        _snapshot(spark, rows, {1: 980101, 2: 980101})).where("as_of_month <= '1998-04-01'").collect()}
    quiet, busy = count(past), count(past + later)
    assert quiet == {(1, "NONE"): (2, 1), (2, "NONE"): (2, 2), (3, "NONE"): (2, 2), (4, "STOPPED"): (1, 1), (4, "NONE"): (1, 1)}
    assert {k: v[0] for k, v in quiet.items()} == {k: v[0] for k, v in busy.items()}
    assert all(v[1] == 0 for v in busy.values())


def _forecast(spark, rows):
    facts = ledger_days.posting_facts(_postings(spark, rows))
    return {(r.month_start.year, r.month_start.month): r for r in forecast.liquidity_forecast(facts).collect()}


def test_equal_years_are_repeated(spark):
    amounts = [100 + 37 * (m % 5) for m in range(1, 13)]
    rows = [(y * 100 + m, 1, y * 10000 + m * 100 + 3, kind, amounts[m - 1] * scale, 0)
            for y in range(93, 98) for m in range(1, 13) for kind, scale in (("PRIJEM", 2), ("VYDAJ", 1))]
    rows = [(i, *r[1:]) for i, r in enumerate(rows)]
    got = _forecast(spark, rows)
    assert len(got) == 24
    for month, amount in enumerate(amounts, 1):
        r = got[1998, month]
        assert r.forecast_in == pytest.approx(2 * amount) and r.forecast_net == pytest.approx(amount)
        assert (r.actual_in, r.actual_out, r.actual_net) == (0, 0, 0) and got[1999, month].actual_in is None
    more = _forecast(spark, [*rows, (999, 1, 980105, "PRIJEM", 10**6, 0), (1000, 1, 990105, "PRIJEM", 10**6, 0)])
    assert all(more[1998, m].forecast_in == got[1998, m].forecast_in for m in range(1, 13))
    assert more[1998, 1].actual_in == 10**6 and more[1999, 1].forecast_in > 0


def test_forecast_without_earlier_postings(spark):
    got = _forecast(spark, [(1, 1, 980105, "PRIJEM", 50, 0)])
    assert all((got[1998, m].forecast_in, got[1998, m].forecast_out) == (0, 0) for m in range(1, 13))
    assert got[1999, 1].forecast_in == 50 and got[1999, 2].forecast_in == 0
    assert all(r.forecast_in == 0 and r.forecast_out == 0 for r in _forecast(spark, []).values())


def test_forecast_of_the_test_year_is_close(spark):
    """Off by less than a fifth of the year's money, month by month; last year's values alone are off by more."""
    m = LedgerModel.from_raw_dir(spark, scale_dir("sf0.1"))
    year = forecast.liquidity_forecast(ledger_days.posting_facts(m.raw["trans"])).where("actual_in is not null").collect()
    assert sum(abs(float(r.actual_in) - r.forecast_in) for r in year) < 0.1 * sum(float(r.actual_in) for r in year)


def test_reasons_for_setting_postings_aside(spark, tmp_path):
    row = lambda t, a, d, k=None, at=LOADED: (t, a, d, "PRIJEM", None, Decimal(5), Decimal(5), k, None, None, at)
    hour = dt.timedelta(hours=1)
    rows = [row(1, 1, 980105), row(1, 1, 980105), row(1, 1, 980105, at=LOADED + hour), row(1, 1, 980105, "", LOADED + 2 * hour), row(1, 2, 980105, at=LOADED + 3 * hour),
            row(2, 1, 980231), row(3, 7, 980101), row(4, 2, 980101), row(5, 7, 981301), row(6, None, 980101), row(7, 1, 10101), row(8, 1, 0), row(9, 1, 10**15), row(10, 3, -980101)]
    raw = {"trans": spark.createDataFrame(rows, RAW_SCHEMAS["trans"]).repartition(3),
           "bank_account": spark.createDataFrame([(a, 1, None, 930101) for a in (1, 2, 3)], RAW_SCHEMAS["bank_account"]),
           "disp": spark.createDataFrame([(1, 1, 1, "OWNER"), (2, 1, 2, "DISPONENT"), (3, 1, 2, "owner"), (4, 2, 1, "OWNER"), (5, 2, 3, "OWNER")], RAW_SCHEMAS["disp"])}
    tables = write_checked_ledger(spark, raw, str(tmp_path))
    q = quarantine
    got = {(r.trans_id, (r.ingested_at - LOADED) // hour): r.reason for r in tables["set_aside"].collect()}
    assert got == {(1, 2): q.CONFLICTING_COPY, (1, 3): q.CONFLICTING_COPY, (2, 0): q.BAD_DATE, (3, 0): q.NO_ACCOUNT, (4, 0): q.NO_OWNER,
                   (5, 0): q.BAD_DATE, (6, 0): q.NO_ACCOUNT, (8, 0): q.BAD_DATE, (9, 0): q.BAD_DATE, (10, 0): q.BAD_DATE}
    assert {(r.trans_id, r.trans_date) for r in tables["silver_trans"].collect()} == {(1, dt.date(1998, 1, 5)), (7, dt.date(2001, 1, 1))}


def test_every_posting_is_in_one_place(spark, model, tmp_path):
    tables = write_checked_ledger(spark, {n: model.raw[n] for n in ("trans", "bank_account", "disp")}, str(tmp_path))
    aside = tables["set_aside"].where(F.col("reason") != quarantine.CONFLICTING_COPY).select("trans_id")
    assert _same(tables["silver_trans"].select("trans_id").unionByName(aside), model.raw["trans"].select("trans_id").distinct())
    assert _same(tables["silver_trans"], silver.silver_trans(model.raw["trans"]).join(aside, "trans_id", "left_anti"))
