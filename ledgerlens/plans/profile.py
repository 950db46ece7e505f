"""Profiling and data-quality jobs over a folder of raw tables.

Each job takes ``(spark, raw_dir)`` and returns a lazy DataFrame over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG
from ledgerlens.functions import columns as C
from ledgerlens.operators import graph as G
from ledgerlens.operators import profiling as P
from ledgerlens.operators import ledger_days, silver
from ledgerlens.schemas import RAW_TABLES
from ledgerlens.sources.raw import load_raw, read_as_stored, read_raw


def _all(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return load_raw(spark, raw_dir, RAW_TABLES)


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _stored_order(spark: SparkSession, raw_dir: str) -> dict[str, list[str]]:
    return {name: df.columns for name, df in load_raw(spark, raw_dir, read=read_as_stored).items()}


def column_catalog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each raw table's columns in stored order."""
    return P.column_catalog(load_raw(spark, raw_dir, read=read_as_stored))


def table_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Type, NULLs and exact distinct values of every raw column."""
    return P.table_profile(_all(spark, raw_dir), _stored_order(spark, raw_dir))


def approx_table_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """As table_profile, with approximate distinct counts in one pass."""
    return P.approx_table_profile(_all(spark, raw_dir), _stored_order(spark, raw_dir))


def ledger_span(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw date range and distinct accounts of the ledger."""
    return P.ledger_span(read_raw(spark, raw_dir, "trans"))


def loan_status_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loans per status with mean amount and share."""
    return P.loan_status_mix(read_raw(spark, raw_dir, "loan"))


def value_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Value frequencies of owner type, statement frequency and raw purpose code."""
    counts = _union([P.value_counts(read_raw(spark, raw_dir, "disp"), "type", "disp"),
                     P.value_counts(read_raw(spark, raw_dir, "bank_account"), "frequency", "bank_account"),
                     P.value_counts(read_raw(spark, raw_dir, "trans"), "k_symbol", "trans")])
    return counts.orderBy("table_name", F.col("n_rows").desc(), F.col("value").asc_nulls_last())


def key_multiplicity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How many accounts have one, two or more client links."""
    return P.key_multiplicity(read_raw(spark, raw_dir, "disp"), "account_id")


def duplicate_key_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows beyond the first occurrence for candidate key columns."""
    disp, trans = read_raw(spark, raw_dir, "disp"), read_raw(spark, raw_dir, "trans")
    return _union([P.duplicate_key_counts(disp, "account_id", "disp"),
                   P.duplicate_key_counts(disp, "client_id", "disp"),
                   P.duplicate_key_counts(trans, "trans_id", "trans")])


def non_numeric_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Non-numeric values of the text-typed district indicators."""
    return P.non_numeric_counts(read_raw(spark, raw_dir, "district"), ["A12", "A15"])


def non_numeric_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """District rows with a non-numeric unemployment or crime value."""
    return P.non_numeric_rows(read_raw(spark, raw_dir, "district"), ["A12", "A15"])


def date_column_scan(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw columns that hold dates by name, with type and sample."""
    return P.date_column_scan(_all(spark, raw_dir))


def yymmdd_part_ranges(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Part ranges of the packed integer dates."""
    return _union([P.yymmdd_part_ranges(read_raw(spark, raw_dir, "bank_account"), "date", "bank_account"),
                   P.yymmdd_part_ranges(read_raw(spark, raw_dir, "trans"), "date", "trans"),
                   P.yymmdd_part_ranges(read_raw(spark, raw_dir, "loan"), "date", "loan"),
                   P.yymmdd_part_ranges(read_raw(spark, raw_dir, "client"), "birth_number", "client")])


def decoded_date_span(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First and last decoded ledger date and years spanned."""
    return P.decoded_date_span(read_raw(spark, raw_dir, "trans"))


def blank_kinds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Kinds of blank purpose codes counted apart."""
    return P.blank_kinds(read_raw(spark, raw_dir, "trans"), "k_symbol")


def low_cardinality_scan(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Value counts of every raw column with 2 to 12 distinct values."""
    return P.low_cardinality_scan(_all(spark, raw_dir), 12)


def type_operation_crosstab(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw type against operation."""
    return P.type_operation_crosstab(read_raw(spark, raw_dir, "trans"))


def share_of_total(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count and share of postings per (type, operation)."""
    return P.share_of_total(read_raw(spark, raw_dir, "trans"))


def numeric_describe(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Summary statistics of every numeric raw column."""
    return P.numeric_describe(_all(spark, raw_dir))


def grouped_describe(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Summary statistics of the amount per raw type."""
    return P.grouped_describe(read_raw(spark, raw_dir, "trans"), "type", "amount")


def structural_null_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Where NULL operations fall across purpose codes and types."""
    return P.structural_null_profile(read_raw(spark, raw_dir, "trans"), "operation", ["k_symbol", "type"])


def null_subset_describe(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Statistics of the amount where the operation is NULL."""
    return P.null_subset_describe(read_raw(spark, raw_dir, "trans"), "operation", "amount")


def overdraft_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, accounts and lowest balance of overdrafts."""
    return P.overdraft_summary(read_raw(spark, raw_dir, "trans"))


def overdraft_by_purpose(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw purpose codes of postings that left a negative balance."""
    return P.overdraft_by_purpose(read_raw(spark, raw_dir, "trans"))


def birth_month_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clients per encoded birth month."""
    return P.birth_month_histogram(read_raw(spark, raw_dir, "client"))


def birth_month_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The two encoded birth-month clusters."""
    return P.birth_month_clusters(read_raw(spark, raw_dir, "client"))


def _decoded_postings(spark: SparkSession, raw_dir: str) -> DataFrame:
    columns = ["account_id", "date", "type", "amount", "balance"]
    return silver.distinct_postings(read_raw(spark, raw_dir, "trans"), columns).withColumn(
        "trans_date", C.parse_yymmdd("date", DEFAULT_CONFIG))


def infer_direction(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shares of postings per raw type whose balance rose or fell by their amount."""
    return P.infer_direction(_decoded_postings(spark, raw_dir))


def balance_chain_breaks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Postings whose balance does not follow from the previous one."""
    return P.balance_chain_breaks(silver.silver_trans(read_raw(spark, raw_dir, "trans")))


def late_arrival_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late and repeated deliveries per posting month."""
    return P.late_arrival_report(read_raw(spark, raw_dir, "trans"))


def closing_balance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each account's balance after its last posting."""
    return ledger_days.last_postings(ledger_days.account_days(ledger_days.posting_facts(read_raw(spark, raw_dir, "trans"))))


def join_fanout_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ledger rows before and after joining accounts and client links."""
    return P.join_fanout_audit(read_raw(spark, raw_dir, "trans"),
                               {"bank_account": read_raw(spark, raw_dir, "bank_account"),
                                "disp": read_raw(spark, raw_dir, "disp")}, "account_id")


def join_measure_inflation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Closing balance inflated by joining all client links instead of owners."""
    closing = ledger_days.last_postings(ledger_days.account_days(ledger_days.posting_facts(read_raw(spark, raw_dir, "trans"))))
    return P.join_measure_inflation(closing, read_raw(spark, raw_dir, "disp"))


def bad_dimension_impact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accounts in districts with unparseable indicators."""
    return P.bad_dimension_impact(read_raw(spark, raw_dir, "district"), read_raw(spark, raw_dir, "bank_account"))


def ledger_preview(spark: SparkSession, raw_dir: str, n: int = 3) -> DataFrame:
    """First raw ledger rows in key order."""
    return P.preview(read_raw(spark, raw_dir, "trans"), [F.col("trans_id").asc_nulls_last(),
                                                         F.col("ingested_at").asc_nulls_last()], n)


def duplicate_key_example(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All client links of the account with the most links."""
    return P.duplicate_key_example(read_raw(spark, raw_dir, "disp"), "account_id")


def approx_amount_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate percentiles of the raw amount per raw type, in one pass."""
    return P.approx_quantiles(read_raw(spark, raw_dir, "trans"), "type", "amount")


def shared_account_groups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clients grouped through shared accounts, directly or through chains of links."""
    return G.shared_account_groups(read_raw(spark, raw_dir, "disp"))
