"""Hand-written cases for the cleaning rules and the risk model (small invented rows)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import columns as C
from ledgerlens.operators import gold, silver
from ledgerlens.plans.model import LedgerModel
from ledgerlens.schemas import RAW_SCHEMAS
from tests.conftest import scale_dir

D = dt.date


def test_yymmdd_dates(spark):
    df = spark.createDataFrame([(930101,), (960229,), (681231,), (690101,)], "d long")
    got = [r[0] for r in df.select(silver.C.parse_yymmdd("d")).collect()]
    assert got == [D(1993, 1, 1), D(1996, 2, 29), D(2068, 12, 31), D(1969, 1, 1)]


def test_impossible_date_fails(spark):
    df = spark.createDataFrame([(930231,)], "d long")
    with pytest.raises(Exception):
        df.select(silver.C.parse_yymmdd("d")).collect()


def test_birth_numbers(spark):
    df = spark.createDataFrame([(1, 706213, 1), (2, 110820, 1)], RAW_SCHEMAS["client"])
    got = {r.client_id: (r.gender, r.birth_date) for r in silver.silver_client(df).collect()}
    assert got == {1: ("Female", D(1970, 12, 13)), 2: ("Male", D(1911, 8, 20))}


def test_district_junk_is_null(spark):
    row = (1, "a", "b", 1, 1, 1, 1, 1, 1, 1.0, 1, "?", 1.0, 1, "1.6", 1)
    row2 = (2, "a", "b", 1, 1, 1, 1, 1, 1, 1.0, 1, "1.5", 1.0, 1, "900", 1)
    got = silver.silver_district(spark.createDataFrame([row, row2], RAW_SCHEMAS["district"])).orderBy("district_id").collect()
    assert got[0].unemployment_95 is None and got[0].crimes_95 is None
    assert got[1].unemployment_95 == 1.5 and got[1].crimes_95 == 900


def _trans(spark, rows):
    """Raw postings: (trans_id, account_id, yymmdd, type, operation, amount, balance, k_symbol)."""
    full = [(t, a, d, ty, op, Decimal(str(am)), None if b is None else Decimal(str(b)), k, None, None,
             dt.datetime(1999, 1, 1)) for t, a, d, ty, op, am, b, k in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["trans"])


def test_purpose_and_operation_decoding(spark):
    nbsp = " "
    rows = [(1, 1, 930105, "PRIJEM", None, 1, 1, None), (2, 1, 930105, "PRIJEM", " ", 1, 2, ""),
            (3, 1, 930105, "VYDAJ", "VYBER", 1, 1, " "), (4, 1, 930105, "VYDAJ", "VYBER", 1, 0, f" SIPO{nbsp}"),
            (5, 1, 930105, "VYDAJ", "VYBER", 1, -1, " X "), (6, 1, 930105, "VYDAJ", "VYBER", 1, -1, "\tSIPO")]
    got = {r.trans_id: (r.operation, r.purpose) for r in silver.silver_trans(_trans(spark, rows)).collect()}
    assert got[1] == ("Interest credit", None)
    assert got[2] == (" ", None)
    assert got[3][1] is None
    assert got[4][1] == "Household payment"
    assert got[5][1] == "X"
    assert got[6][1] == "\tSIPO"


def _model(spark, accounts, trans_rows, disp=None):
    """accounts: (account_id, yymmdd opened); every account gets one owner unless disp is given."""
    acc = spark.createDataFrame([(a, 1, "POPLATEK MESICNE", d) for a, d in accounts], RAW_SCHEMAS["bank_account"])
    disp = disp if disp is not None else [(a, a, a, "OWNER") for a, _ in accounts]
    raw = {"bank_account": acc, "disp": spark.createDataFrame(disp, RAW_SCHEMAS["disp"]),
           "trans": _trans(spark, trans_rows)}
    return LedgerModel(spark, raw)


def test_unknown_type_counts_in_net_flow_only(spark):
    m = _model(spark, [(1, 980101)], [(1, 1, 981210, "X", "VKLAD", 10, 10, None)])
    dec = m.fact_account_monthly.where(F.col("month_start") == D(1998, 12, 1)).first()
    assert (dec.money_in, dec.money_out, dec.net_flow) == (0, 0, 10)


def test_owner_and_authorised_user_give_one_fact_row(spark):
    m = _model(spark, [(1, 980101), (2, 980101)], [(1, 1, 981210, "PRIJEM", "VKLAD", 10, 10, None),
                                                   (2, 2, 981210, "PRIJEM", "VKLAD", 10, 10, None)],
               disp=[(1, 11, 1, "OWNER"), (2, 12, 1, "DISPONENT")])
    facts = m.fact_transaction.collect()
    assert [(r.trans_id, r.client_id) for r in facts] == [(1, 11)]


def test_month_end_balance_uses_ledger_order(spark):
    rows = [(9, 1, 981203, "PRIJEM", "VKLAD", 1, 50, None), (1, 1, 981220, "PRIJEM", "VKLAD", 1, 70, None),
            (2, 1, 981220, "PRIJEM", "VKLAD", 1, 80, None)]
    m = _model(spark, [(1, 980101)], rows)
    dec = m.fact_account_monthly.where(F.col("month_start") == D(1998, 12, 1)).first()
    assert dec.end_balance == 80


def test_negative_flag_and_end_balance(spark):
    rows = [(1, 1, 981201, "VYDAJ", "VYBER", 5, -5, None), (2, 1, 981202, "PRIJEM", "VKLAD", 25, 20, None)]
    dec = _model(spark, [(1, 980101)], rows).fact_account_monthly.where(F.col("month_start") == D(1998, 12, 1)).first()
    assert dec.had_negative_balance == 1 and dec.end_balance == 20


def test_late_opened_account(spark):
    m = _model(spark, [(1, 980930)], [(1, 1, 981015, "PRIJEM", "VKLAD", 100, 100, None)])
    snap = [(r.month_start.month, r.end_balance, r.is_inactive_month)
            for r in m.fact_account_monthly.orderBy("month_start").collect()]
    assert snap == [(9, 0, True), (10, 100, False), (11, 100, True), (12, 100, True)]
    a = m.dim_account.first()
    assert (a.months_inactive, a.tenure_months, a.risk_segment_code) == (2, 3, "ACTIVE")


@pytest.mark.parametrize("last_month,segment", [(10, "ACTIVE"), (9, "WARNING"), (7, "WARNING"), (6, "DORMANT")])
def test_silence_segments(spark, last_month, segment):
    m = _model(spark, [(1, 970101)], [(1, 1, 980000 + last_month * 100 + 15, "PRIJEM", "VKLAD", 100, 100, None)])
    assert m.dim_account.first().risk_segment_code == segment


@pytest.mark.parametrize("balances,declining,segment", [((400, 300, 200, 100), True, "WARNING"),
                                                         ((400, 300, 300, 100), False, "ACTIVE")])
def test_three_month_decline(spark, balances, declining, segment):
    rows = [(i + 1, 1, 980915 + i * 100, "PRIJEM", "VKLAD", 1, b, None) for i, b in enumerate(balances)]
    a = _model(spark, [(1, 970101)], rows).dim_account.first()
    assert (a.balance_declining_3m, a.risk_segment_code) == (declining, segment)


@pytest.mark.parametrize("balances,flag", [((200, 100), None), ((100, 200), False)])
def test_short_history_decline_flag(spark, balances, flag):
    rows = [(i + 1, 1, 981115 + i * 100, "PRIJEM", "VKLAD", 1, b, None) for i, b in enumerate(balances)]
    a = _model(spark, [(1, 981101)], rows).dim_account.first()
    assert a.balance_declining_3m is flag and a.risk_segment_code == "ACTIVE"


def test_account_without_postings_and_future_account(spark):
    m = _model(spark, [(1, 950101), (2, 990115)], [(1, 3, 981215, "PRIJEM", "VKLAD", 1, 1, None)])
    got = {r.account_id: r for r in m.dim_account.collect()}
    assert got[1].months_inactive is None and got[1].current_balance == 0
    assert got[1].balance_declining_3m is False and got[1].risk_segment_code == "ACTIVE"
    assert got[1].balance_tier_code == "LOW"
    assert got[2].current_balance is None and got[2].risk_segment_code == "ACTIVE"
    assert got[2].balance_tier_code == "LOW"
    assert m.fact_account_monthly.where("account_id = 2").count() == 0


def test_balance_tiers(spark):
    vals = [100000, 50000, 20000, Decimal("19999.99"), -1, None]
    df = spark.createDataFrame([(Decimal(str(v)) if v is not None else None,) for v in vals], "b decimal(18,2)")
    got = [r[0] for r in df.select(silver.C.balance_tier_code("b")).collect()]
    assert got == ["VERY_HIGH", "HIGH", "MEDIUM", "LOW", "LOW", "LOW"]


def test_age_bands(spark):
    cl = spark.createDataFrame([(1, 690101, 1), (2, 681231, 1), (3, 530601, 1), (4, 385601, 1)], RAW_SCHEMAS["client"])
    disp = spark.createDataFrame([(i, i, i, "OWNER") for i in range(1, 5)], RAW_SCHEMAS["disp"])
    got = {r.client_id: (r.age_1998, r.age_band_code)
           for r in gold.dim_client(silver.silver_client(cl), silver.silver_disp(disp)).collect()}
    assert got == {1: (29, "UNDER_30"), 2: (30, "30_44"), 3: (45, "45_59"), 4: (60, "60_PLUS")}


def test_calendar(spark):
    cal = gold.dim_date(spark)
    assert cal.count() == 2191
    d = cal.where(F.col("date") == D(1993, 1, 2)).first()
    assert d.day_name == "Saturday" and d.is_weekend and d.month_name == "January" and d.year_month == 199301


def test_risk_features_follow_from_the_snapshot(spark):
    """Each account's features against the rows of its months, oldest first."""
    m = LedgerModel.from_raw_dir(spark, scale_dir("odd"))
    months = {}
    for r in sorted(m.fact_account_monthly.collect(), key=lambda r: r.month_start):
        months.setdefault(r.account_id, []).append(r)
    for f in m.account_risk_features.collect():
        rows = months.get(f.account_id, [])
        last = [r.end_balance for r in rows[-4:]]
        falling = len(last) == 4 and all(x > y for x, y in zip(last, last[1:]))
        assert f.last_transaction_month == max((r.month_start for r in rows if r.n_transactions), default=None)
        assert f.penalty_count == sum(r.n_penalty for r in rows) and bool(f.balance_declining_3m) == falling
        assert f.current_balance == (last[-1] if last else None)


def test_delimited_raw_fallback(spark, tmp_path):
    # A made-up district delivery as ';' text with no Parquet beside it.
    (tmp_path / "district.csv").write_text(
        "A1;A2;A3;A4;A5;A6;A7;A8;A9;A10;A11;A12;A13;A14;A15;A16\n"
        "1;Alpha;North;1000;1;1;1;1;1;50.5;9000;?;1.5;100;?;900\n")
    from ledgerlens.sources.raw import read_raw
    rows = read_raw(spark, str(tmp_path), "district").collect()
    assert len(rows) == 1 and rows[0].A12 == "?" and rows[0].A10 == 50.5


def test_previous_balance_across_chunks(spark):
    from ledgerlens.operators import profiling
    rows = [(1, 10, D(1998, 1, 1), 5), (2, 10, D(1998, 1, 1), 6), (7, 10, D(1998, 1, 1), 7),
            (3, 10, D(1998, 1, 2), None), (9, 10, D(1998, 1, 2), 9), (4, 11, D(1998, 1, 1), 1)]
    df = spark.createDataFrame(rows, "trans_id long, account_id long, trans_date date, balance int")
    for chunk in (1, 2, 1 << 20):
        got = {r.trans_id: (r.has_prev, r.prev_balance)
               for r in profiling.with_previous_balance(df, chunk_ids=chunk).collect()}
        assert got == {1: (False, None), 2: (True, 5), 7: (True, 6), 3: (True, 7), 9: (True, None), 4: (False, None)}


def test_snapshot_covers_exactly_the_grid(spark):
    m = LedgerModel.from_raw_dir(spark, scale_dir("odd"))
    cells = m.fact_account_monthly.select("account_id", "month_start")
    grid = m.silver_account.where("opened_date < '1999-01-01'").select("account_id", F.explode(F.expr(
        "sequence(greatest(trunc(opened_date, 'month'), date'1993-01-01'), date'1998-12-01', interval 1 month)")).alias("month_start"))
    assert cells.exceptAll(grid).count() == 0 and grid.exceptAll(cells).count() == 0


def test_star_slice_by_other_attributes(spark):
    from ledgerlens.operators import reports
    m = LedgerModel.from_raw_dir(spark, scale_dir("sf0.01"))
    links = gold.owner_accounts(m.silver_disp, m.silver_account)
    by_band = reports.star_slice(m.ledger_days, links, m.dim_client, m.dim_account, m.dim_district,
                                 by=["age_band_code", "month"])
    totals = by_band.agg(F.sum("n_transactions")).first()[0]
    assert totals == m.fact_transaction.count()
    with pytest.raises(ValueError):
        reports.star_slice(m.ledger_days, links, m.dim_client, m.dim_account, m.dim_district, by=["nope"])


def test_salted_fact_equals_plain_join(spark):
    m = LedgerModel.from_raw_dir(spark, scale_dir("odd"))
    hot = gold.hot_keys(m.raw["trans"], "account_id", share=0.01, fraction=0.5)
    assert hot, "the clearing account should be hot"
    salted = gold.fact_transaction(m.silver_trans, m.silver_disp, m.silver_account, hot, salts=4)
    plain = gold.fact_transaction(m.silver_trans, m.silver_disp, m.silver_account)
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_public_column_functions(spark):
    from ledgerlens.functions import columns as C
    nbsp = " "
    df = spark.createDataFrame([(f"{nbsp}UROK ", 706213, D(1998, 1, 20), D(1998, 3, 1))],
                               "k string, b long, s date, e date")
    r = df.select(C.decode_purpose("k").alias("p"), C.decode_birth_number("b").alias("bn"),
                  C.calendar_diff("month", "s", "e").alias("m"), C.calendar_diff("year", "s", "e").alias("y")).first()
    assert r.p == "Interest credited"
    assert (r.bn.gender, r.bn.birth_date) == ("Female", D(1970, 12, 13))
    assert (r.m, r.y) == (2, 0)
    with pytest.raises(ValueError):
        C.calendar_diff("day", "s", "e")


def test_shares_are_rounded_once(spark):
    # Rounding to six places first would turn the first share into 12.345 and then 12.35.
    df = spark.createDataFrame([(123_449_996, 1_000_000_000), (1, 800), (0, 5), (1, 0)], "part long, whole long")
    got = [r[0] for r in df.select(C.ratio_half_away(F.col("part") * 100, "whole", 2)).collect()]
    assert got == [12.34, 0.13, 0.0, None]
