"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from ledgerlens.operators.sql import available, given, reference_sql
from ledgerlens.plans import registry
from tests.conftest import duck, same_rows, scale_dir, spark_rows

SCALES = ["sf0.01", "odd"]
# Queries that return what another statement states.
SAME_AS = {"ledger_refresh": "risk_segment_summary", "dim_district": "silver_district",
           "closing_balance_stream": "closing_balance"}
CASES = [name for name in available() if name in registry.QUERIES] + sorted(SAME_AS)


@pytest.mark.parametrize("sf", SCALES)
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, name, sf):
    raw = scale_dir(sf)
    df = registry.QUERIES[name](spark, raw)
    statement, con = SAME_AS.get(name, name), duck(raw)
    for result in given(statement):
        con.register(result, registry.QUERIES[result](spark, raw).toArrow())
    expected = con.execute(reference_sql(statement)).fetchall()
    ok, msg = same_rows(spark_rows(df), expected)
    assert ok, f"{name}: {msg}"
