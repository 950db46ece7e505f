"""Checks on delivered postings before they reach the model.

A posting with an impossible date would stop the cleaning job; one of an unknown account, or of an
account without an owner, would silently drop out of the star schema; a second delivery that
disagrees with the first would be ignored. All of them are found here, each with its reason.

Scale: the ledger is shuffled once, on ``trans_id``. Accounts are checked by their distinct ids, which
leave each task once however many postings an account has. Normally few of them are faulty, so the
ledger meets a small table that Spark broadcasts by its size; a large one it joins by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, LedgerConfig
from ledgerlens.functions import columns as C

CONFLICTING_COPY, BAD_DATE, NO_ACCOUNT, NO_OWNER = "CONFLICTING_COPY", "BAD_DATE", "NO_ACCOUNT", "NO_OWNER"


def faulty_accounts(trans: DataFrame, account: DataFrame, disp: DataFrame) -> DataFrame:
    """(account_id, account_fault) for accounts with postings that the account table lacks, or that no
    one owns. Postings without an account id have an id that is in no table."""
    opened = account.select("account_id", F.lit(True).alias("opened")).distinct()
    owned = disp.where(F.col("type") == "OWNER").select("account_id", F.lit(True).alias("owned")).distinct()
    fault = F.when(F.col("opened").isNull(), NO_ACCOUNT).when(F.col("owned").isNull(), NO_OWNER)
    posted = trans.select("account_id").distinct()
    return posted.join(opened, "account_id", "left").join(owned, "account_id", "left").select(
        "account_id", fault.alias("account_fault")).where("account_fault is not null")


def check_deliveries(trans: DataFrame, faulty: DataFrame, config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """The columns of ``trans`` and ``reason``: NULL for a sound posting, else why it is set aside.

    One row per trans_id, its earliest delivery, and one for each later delivery that differs from it.
    Later deliveries that only repeat it are dropped; so are repeated rows of one delivery. ``faulty``
    is the result of :func:`faulty_accounts`."""
    values = [c for c in trans.columns if c not in ("trans_id", "ingested_at")]
    deliveries = Window.partitionBy("trans_id").orderBy("ingested_at", *values)
    content = F.struct(*values)
    compared = trans.select(
        "*", F.row_number().over(deliveries).alias("nth"), F.lag("ingested_at").over(deliveries).alias("last_at"),
        content.eqNullSafe(F.first(content).over(deliveries)).alias("agrees"))
    first = F.col("nth") == 1
    kept = compared.where(first | (~F.col("agrees") & ~F.col("ingested_at").eqNullSafe(F.col("last_at"))))
    known = faulty.select(F.col("account_id").alias("faulty_id"), "account_fault")
    joined = kept.join(known, F.col("account_id").eqNullSafe(F.col("faulty_id")), "left")
    reason = (F.when(~first, CONFLICTING_COPY).when(~C.is_yymmdd("date", config), BAD_DATE).otherwise(F.col("account_fault")))
    return joined.select(*trans.columns, reason.alias("reason"))
