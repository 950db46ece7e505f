"""Delimited text with a header line: read with declared types, write so that it reads back.

The separator is taken from the header line (one of ';', ',' and tab): the first line
is the only thing read on the driver. Values are never trimmed, and a value that does
not fit its declared type fails the scan instead of silently becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SEPARATORS = (";", ",", "\t")
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def detect_separator(header: str, candidates=SEPARATORS) -> str:
    """The candidate that splits the header line into the most fields."""
    counts = {c: header.count(c) for c in candidates}
    best = max(candidates, key=lambda c: counts[c])
    if counts[best] == 0:
        raise ValueError(f"no separator among {candidates!r} in header {header[:80]!r}")
    return best


def header_line(spark: SparkSession, path: str) -> str:
    first = spark.read.text(path).limit(1).collect()
    if not first:
        raise ValueError(f"no header line in {path}")
    return first[0][0]


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   sep: str | None = None) -> DataFrame:
    """Read delimited text with a header using ``schema`` (the header must name its columns).

    Without a schema the types are inferred, for profiling a delivery whose types are
    themselves in question; pipelines always pass the declared schema.
    """
    sep = sep or detect_separator(header_line(spark, path))
    reader = spark.read.schema(schema) if schema is not None else spark.read.option("inferSchema", True)
    return (reader
            .option("header", True).option("sep", sep)
            .option("enforceSchema", False).option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .csv(path))


def write_delimited(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write a table as delimited text with a header; NULL is an empty field, spaces are kept."""
    (df.write.mode("overwrite")
     .option("header", True).option("sep", sep)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", TIMESTAMP_FORMAT)
     .csv(path))
