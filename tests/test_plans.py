"""Every query plans with built-in expressions only: no Python UDF evaluation and no
Cartesian product (one-row totals are joined as broadcast nested loops)."""

import datetime as dt

import pytest

from ledgerlens.functions.columns import packed_between
from ledgerlens.plans import registry, star
from tests.conftest import scale_dir

WRITES_OR_STREAMS = {"build_silver", "build_gold", "ledger_refresh", "ledger_quarantine", "trans_stream_ingest",
                     "overdraft_alert_stream", "monthly_activity_stream", "closing_balance_stream"}
PYTHON_EXECS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", sorted(set(registry.QUERIES) - WRITES_OR_STREAMS))
def test_plan_has_no_python_or_cartesian_product(spark, name):
    df = registry.QUERIES[name](spark, scale_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(p in plan for p in PYTHON_EXECS), plan
    assert "CartesianProduct" not in plan, plan


@pytest.mark.parametrize("name", ["outflow_by_counterparty_bank", "standing_order_lapse", "counterparty_bank_shift", "account_bank_shift"])
def test_recent_reports_push_the_date_into_the_scan(spark, name):
    plan = getattr(star, name)(spark, scale_dir("sf0.001"))._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(date,97" in plan or "GreaterThanOrEqual(date,98" in plan


def test_packed_dates_over_a_turn_of_the_century(spark):
    first, last = dt.date(1998, 12, 1), dt.date(2001, 1, 31)
    days = spark.createDataFrame([(981130,), (981201,), (991231,), (101,), (10131,), (10201,), (None,)], "d long")
    assert [r.d for r in days.where(packed_between("d", first, last)).collect()] == [981201, 991231, 101, 10131]
