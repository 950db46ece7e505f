"""Write and read table layers (silver, gold) as Parquet folders, with a completion log.

Each table is written with ``mode('overwrite')`` into its own folder, so a table only
ever holds rows of one run. After a table is written and counted back, a one-row entry
(table, rows, input fingerprint) is written to ``<layer>/manifest/<table>``; a resumed
run skips tables whose entry matches its fingerprint and rewrites all others. The entry is
emptied before a rewrite starts, so a table whose rewrite was stopped never counts as finished.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

MANIFEST_SCHEMA = "table_name string, n_rows bigint, fingerprint string"


def table_path(layer_dir: str, name: str) -> str:
    return f"{layer_dir.rstrip('/')}/{name}"


def _manifest_path(layer_dir: str, name: str) -> str:
    return f"{layer_dir.rstrip('/')}/manifest/{name}"


def read_table(spark: SparkSession, layer_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(layer_dir, name))


def _finished(spark: SparkSession, layer_dir: str, name: str, fingerprint: str) -> Row | None:
    """The log entry of a finished write of ``name`` with this fingerprint."""
    try:
        rows = spark.read.schema(MANIFEST_SCHEMA).parquet(_manifest_path(layer_dir, name)).collect()
    except AnalysisException:
        return None
    for r in rows:
        if r["fingerprint"] == fingerprint:
            return r
    return None


def completed(spark: SparkSession, layer_dir: str, name: str, fingerprint: str) -> int | None:
    """Row count recorded for ``name`` by a finished write with this fingerprint, else None."""
    entry = _finished(spark, layer_dir, name, fingerprint)
    return entry and entry["n_rows"]


def _log(spark: SparkSession, layer_dir: str, name: str, entries: list[tuple[str, int, str]]) -> None:
    spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(_manifest_path(layer_dir, name))


def write_table(spark: SparkSession, df: DataFrame, layer_dir: str, name: str, fingerprint: str) -> int:
    """Overwrite one table, count it back from storage and log its completion."""
    path = table_path(layer_dir, name)
    _log(spark, layer_dir, name, [])
    df.write.mode("overwrite").parquet(path)
    n_rows = spark.read.parquet(path).count()
    _log(spark, layer_dir, name, [(name, n_rows, fingerprint)])
    return n_rows


def staged(spark: SparkSession, rows: Callable[[], DataFrame], staging_dir: str, step: str) -> DataFrame:
    """``rows()``, written under the name ``step`` and read back; repeated with the same name, a
    finished write is read again and ``rows`` isn't called, so what it reads may have changed since."""
    if _finished(spark, staging_dir, step, step) is None:
        rows().write.mode("overwrite").parquet(table_path(staging_dir, step))
        _log(spark, staging_dir, step, [(step, None, step)])
    return read_table(spark, staging_dir, step)


def replace_partitions(spark: SparkSession, rows: Callable[[], DataFrame], table_dir: str, by: str | list[str], step: str) -> None:
    """Replace those partitions of a table that ``rows`` has values of ``by`` for.

    ``rows`` may read the table, so they are staged beside it first. A run stopped while it
    replaces partitions leaves a table that lacks some; repeated with the same ``step``, it
    takes the staged rows and doesn't call ``rows`` again.
    """
    (staged(spark, rows, f"{table_dir.rstrip('/')}_staging", step).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(table_dir))


def write_layer(spark: SparkSession, tables: dict, layer_dir: str, fingerprint: str,
                resume: bool = False, parallel: int = 8) -> list[tuple[str, int]]:
    """Write tables (name -> DataFrame, or a function giving one); they do not depend on
    each other, so up to ``parallel`` of them are written as concurrent Spark jobs.

    With ``resume``, tables already completed for this fingerprint are kept as they are.
    Returns (table_name, n_rows) per table, in name order.
    """
    if not tables:
        raise ValueError("no tables to write")

    def one(name: str) -> tuple[str, int]:
        n_rows = completed(spark, layer_dir, name, fingerprint) if resume else None
        if n_rows is None:
            df = tables[name]() if callable(tables[name]) else tables[name]
            n_rows = write_table(spark, df, layer_dir, name, fingerprint)
        return name, n_rows

    names = sorted(tables)
    if parallel <= 1 or len(names) == 1:
        return [one(n) for n in names]
    with ThreadPoolExecutor(max_workers=min(parallel, len(names))) as pool:
        return list(pool.map(one, names))


def scan_layer(spark: SparkSession, layer_dir: str, names, required=True) -> dict[str, DataFrame]:
    """Read the named tables of a layer; fail naming every one that is missing."""
    frames, missing = {}, []
    for name in names:
        try:
            frames[name] = read_table(spark, layer_dir, name)
        except AnalysisException:
            missing.append(name)
    if missing and required:
        raise FileNotFoundError(f"missing tables in {layer_dir}: {', '.join(sorted(missing))}")
    return frames


def report_frame(spark: SparkSession, report: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(report, "table_name string, n_rows bigint")
