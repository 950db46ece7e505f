"""Locate and load the bank's raw tables with their declared schemas.

A raw table ``name`` lives in ``<raw_dir>/<name>.parquet`` (a file or a folder of files).
When there is none, a delimited delivery is used instead, the first found of
``<name>.asc``, ``.csv``, ``.tsv`` (also in upper case), read with the same declared schema.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

from ledgerlens.schemas import RAW_SCHEMAS, RAW_TABLES
from ledgerlens.sources.delimited import scan_delimited


class MissingTablesError(FileNotFoundError):
    """Raised before any work starts when input tables are missing; names all of them."""

    def __init__(self, missing: list[str], where: str):
        self.missing = sorted(missing)
        super().__init__(f"missing input tables in {where}: {', '.join(self.missing)}")


def raw_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


DELIMITED_EXTENSIONS = (".asc", ".csv", ".tsv", ".ASC", ".CSV", ".TSV")


def _missing(exc: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One raw table with its declared schema; a stored type that differs fails the scan."""
    try:
        return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(raw_dir, name))
    except AnalysisException as exc:
        if not _missing(exc):
            raise
        for ext in DELIMITED_EXTENSIONS:
            try:
                return scan_delimited(spark, f"{raw_dir.rstrip('/')}/{name}{ext}", RAW_SCHEMAS[name])
            except AnalysisException as other:
                if not _missing(other):
                    raise
        raise


def read_as_stored(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One raw table with the columns that its Parquet files hold, in their order; a delimited
    delivery has its declared ones."""
    try:
        return spark.read.parquet(raw_path(raw_dir, name))
    except AnalysisException as exc:
        if not _missing(exc):
            raise
        return read_raw(spark, raw_dir, name)


def load_raw(spark: SparkSession, raw_dir: str, tables: Iterable[str] = RAW_TABLES,
             read: Callable[[SparkSession, str, str], DataFrame] = read_raw) -> dict[str, DataFrame]:
    """Load the named raw tables, failing once with every missing table named."""
    frames, missing = {}, []
    for name in tables:
        try:
            frames[name] = read(spark, raw_dir, name)
        except AnalysisException as exc:
            if _missing(exc):
                missing.append(name)
            else:
                raise
    if missing:
        raise MissingTablesError(missing, raw_dir)
    return frames


def register_raw(spark: SparkSession, frames: dict[str, DataFrame], prefix: str = "bronze_") -> list[str]:
    """Register each raw table as a temporary view ``<prefix><name>``.

    The prefix keeps raw names such as ``trans`` or ``order`` apart from other views.
    """
    names = []
    for name, df in frames.items():
        view = f"{prefix}{name}"
        df.createOrReplaceTempView(view)
        names.append(view)
    return names
