"""Raw to silver: the five cleaned tables the star schema is built from.

Each function is a narrow projection of one raw table (no shuffle), except
``silver_trans``, which removes re-delivered postings with one aggregation on trans_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, LedgerConfig
from ledgerlens.functions import codes
from ledgerlens.functions import columns as C


def silver_district(district: DataFrame) -> DataFrame:
    """Readable names and numeric types; '?' becomes NULL and is never filled in."""
    return district.select(
        F.col("A1").alias("district_id"),
        F.col("A2").alias("district_name"),
        F.col("A3").alias("region"),
        F.col("A4").alias("population"),
        F.col("A9").alias("n_cities"),
        F.col("A10").alias("urban_ratio_pct"),
        F.col("A11").alias("avg_salary"),
        C.coerce_numeric("A12", "double").alias("unemployment_95"),
        F.col("A13").alias("unemployment_96"),
        F.col("A14").alias("entrepreneurs_per_1000"),
        C.coerce_numeric("A15", "int").alias("crimes_95"),
        F.col("A16").alias("crimes_96"),
    )


def silver_account(account: DataFrame, config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Statement frequency in English; the opening date as a date."""
    return account.select(
        "account_id",
        "district_id",
        C.decode_frequency("frequency").alias("statement_frequency"),
        C.parse_yymmdd("date", config).alias("opened_date"),
    )


def silver_disp(disp: DataFrame) -> DataFrame:
    """Owner links only: the account holder, not authorised users."""
    return disp.where(F.col("type") == "OWNER").select("disp_id", "client_id", "account_id")


def silver_client(client: DataFrame) -> DataFrame:
    """Gender and birth date decoded from the birth number, for every client."""
    return client.select(
        "client_id",
        "district_id",
        C.birth_gender("birth_number").alias("gender"),
        C.birth_date("birth_number").alias("birth_date"),
    )


def first_deliveries(trans: DataFrame, columns=None) -> DataFrame:
    """One row per trans_id: its earliest-ingested copy, with ``first_ingested_at``.

    ``columns`` limits the copy to the columns a job needs, so the others are never read
    or shuffled; the earliest delivery decides, and copies with the same trans_id and
    ingested_at are identical, so the choice does not depend on the columns kept.

    Copies of a posting normally agree in every column but ingested_at; when they do
    not, the earliest delivery wins (ties broken by the row's values), so the result
    never depends on file or partition order.

    Rows are shuffled on trans_id (spread evenly whatever the account) before the
    aggregation: copies are about one row in a hundred, so combining them map-side
    would cost a sort of every map partition and save almost nothing. The aggregation
    then sorts each partition once.
    """
    cols = [c for c in (columns or trans.columns) if c not in ("trans_id", "ingested_at")]
    first = F.min(F.struct(F.col("ingested_at").alias("first_ingested_at"), *cols)).alias("r")
    return trans.repartition("trans_id").groupBy("trans_id").agg(first).select("trans_id", "r.*")


# Raw ledger columns the clean ledger is made of (the counterparty bank and account are not).
SILVER_SOURCE_COLUMNS = ["account_id", "date", "type", "operation", "amount", "balance", "k_symbol"]


def distinct_postings(trans: DataFrame, columns=None) -> DataFrame:
    """One row per trans_id of the raw ledger, without the ingestion time."""
    return first_deliveries(trans, columns).drop("first_ingested_at")


def clean_postings(trans: DataFrame, config: LedgerConfig = DEFAULT_CONFIG, keep=()) -> DataFrame:
    """Decode raw postings row by row (no deduplication); ``keep`` names extra columns.

    The trimmed purpose code is computed once, in its own projection, and then decoded.
    """
    return trans.withColumn("_purpose_code", C.blank_to_null(C.trim_spaces("k_symbol"))).select(
        "trans_id",
        "account_id",
        C.parse_yymmdd("date", config).alias("trans_date"),
        C.decode_direction("type").alias("direction"),
        C.decode_operation("operation").alias("operation"),
        "amount",
        "balance",
        C.decode(F.col("_purpose_code"), codes.PURPOSE_LABELS).alias("purpose"),
        *keep,
    )


def silver_trans(trans: DataFrame, config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean ledger: one row per posting, decoded, counterparty columns dropped."""
    return clean_postings(distinct_postings(trans, SILVER_SOURCE_COLUMNS), config)
