"""Delivery streams: split into files, arriving in any order, stopped and restarted, equal to the batch results."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import ledger_days, silver
from ledgerlens.schemas import RAW_SCHEMAS
from ledgerlens.sources.raw import read_raw
from ledgerlens.streaming import ledger_stream as S
from tests.conftest import scale_dir


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    """The odd ledger cut into delivery files by ingestion year, oldest first."""
    trans = read_raw(spark, scale_dir("odd"), "trans")
    folder = tmp_path_factory.mktemp("landing")
    years = sorted(r[0] for r in trans.select(F.year("ingested_at")).distinct().collect())
    files = []
    for y in years:
        staging = folder / f"part_{y}"
        trans.where(F.year("ingested_at") == y).coalesce(1).write.parquet(str(staging))
        files.append((y, next(staging.glob("*.parquet"))))
    return trans, folder, files


def _land(folder, files):
    """Deliveries arrive in order: each file is stamped a minute after the one before."""
    for i, (y, f) in enumerate(files):
        target = folder / f"trans_{y}.parquet"
        if not target.exists():
            target.write_bytes(f.read_bytes())
            stamp = 1_700_000_000 + 60 * i
            os.utime(target, (stamp, stamp))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


KINDS = {"ingest": S.ingest, "alerts": S.overdraft_alerts, "monthly": S.monthly_activity, "closing": S.closing_balance}


def _expected(trans, kind):
    """What the batch jobs make of all deliveries together."""
    clean = silver.clean_postings(silver.first_deliveries(trans), keep=["first_ingested_at"])
    days = ledger_days.account_days(ledger_days.posting_facts(trans))
    return {"ingest": clean, "alerts": clean.where("balance < 0").select(*S.ALERT_COLUMNS), "monthly": ledger_days.monthly_from_days(days),
            "closing": ledger_days.last_postings(days)}[kind]


@pytest.mark.parametrize("kind,newest_first", [("ingest", False), ("monthly", False), *((kind, True) for kind in sorted(KINDS))])
def test_stream_with_restart_equals_batch(spark, deliveries, tmp_path, kind, newest_first):
    """Copies of a posting that disagree are in the deliveries, so newest first needs corrections."""
    trans, folder, files = deliveries
    files = files[::-1] if newest_first else files
    landing = tmp_path / "landing"
    landing.mkdir()
    sink, ckpt, run = str(tmp_path / "sink"), str(tmp_path / "ckpt"), KINDS[kind]
    half = len(files) // 2
    _land(landing, files[:half])
    run(spark, str(landing), sink, ckpt, max_files_per_trigger=2)
    _land(landing, files)
    got = run(spark, str(landing), sink, ckpt, max_files_per_trigger=2)
    expected = _expected(trans, kind)
    assert _same(got.select(*expected.columns), expected)
    assert _same(run(spark, str(landing), sink, ckpt).select(*expected.columns), expected)


def _posting(trans_id, account, day, balance, hour, kind="PRIJEM"):
    return trans_id, account, day, kind, "VKLAD", Decimal(5), None if balance is None else Decimal(balance), None, None, None, dt.datetime(1998, 6, 1, hour)


@pytest.mark.parametrize("kind", sorted(KINDS))
def test_earlier_copies_that_arrive_last_correct_everything(spark, tmp_path, kind):
    """Invented deliveries: the earlier copy moves a posting to another day, account, direction or sign."""
    late = [_posting(1, 1, 980110, 10, 9), _posting(2, 1, 980120, -7, 9), _posting(3, 2, 980105, 3, 9), _posting(4, 3, 980105, 4, 9), _posting(5, 4, 980105, -1, 9)]
    early = [_posting(2, 1, 971230, 8, 1, "VYDAJ"), _posting(3, 1, 980131, None, 1), _posting(4, 3, 980105, -4, 1), _posting(5, 4, 980105, -1, 1), _posting(4, 3, 980105, 9, 5)]
    landing = tmp_path / "landing"
    landing.mkdir()
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for i, rows in enumerate([late, early, late]):
        spark.createDataFrame(rows, RAW_SCHEMAS["trans"]).coalesce(1).write.parquet(str(tmp_path / f"part_{i}"))
        (landing / f"trans_{i}.parquet").write_bytes(next((tmp_path / f"part_{i}").glob("*.parquet")).read_bytes())
        got = KINDS[kind](spark, str(landing), sink, ckpt)
        expected = _expected(spark.read.schema(RAW_SCHEMAS["trans"]).parquet(str(landing)), kind)
        assert _same(got.select(*expected.columns), expected), i


def test_repeated_batch_after_a_stop(spark, tmp_path, monkeypatch):
    """The first run stops after its ledger is written; the next repeats the batch and counts nothing twice."""
    landing = tmp_path / "landing"
    landing.mkdir()
    spark.createDataFrame([_posting(i, i % 2, 980110, 10, 9) for i in range(6)], RAW_SCHEMAS["trans"]).coalesce(1).write.parquet(str(tmp_path / "part"))
    (landing / "trans_0.parquet").write_bytes(next((tmp_path / "part").glob("*.parquet")).read_bytes())
    run = lambda: S.monthly_activity(spark, str(landing), str(tmp_path / "sink"), str(tmp_path / "ckpt"))

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(S, "update_totals", stop)
        with pytest.raises(Exception):
            run()
    assert {(r.account_id, r.n_transactions) for r in run().collect()} == {(0, 3), (1, 3)}
