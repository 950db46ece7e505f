"""Tables that jobs write to the shared folder to cut lineage, and their files as work units."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.workspace import shared_dir


def stored(df: DataFrame, name: str, file_rows: int = 0) -> DataFrame:
    """``df``, written once to a new folder below the shared one and read from there."""
    spark = df.sparkSession
    folder = f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").option("maxRecordsPerFile", file_rows).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the store that Spark takes it to be in. Tasks that open files themselves
    would otherwise look for a path without a scheme on their own disk."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()


def unused(name: str, columns: list[str]) -> str:
    """``name``, or a longer one if ``columns`` has it (in whatever case)."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The store that holds ``path`` and the path inside it; tasks use it for files of their own."""
    if ":" not in path.split("/")[0]:
        return pa.fs.LocalFileSystem(), os.path.abspath(path)
    if path.startswith("file:"):
        return pa.fs.LocalFileSystem(), "/" + unquote(path[5:]).lstrip("/")
    return pa.fs.FileSystem.from_uri(path)


class Parts:
    """Documents as numbered part files of a bounded number of rows.

    Tasks read a part again wherever they run, so several steps can visit the texts without
    shuffling them: only what a step asks and what it is told moves between executors."""

    def __init__(self, docs: DataFrame, name: str, rows: int = 10_000):
        self.spark = docs.sparkSession
        self.table = stored(docs, name, rows)
        self.paths = sorted(self.table.inputFiles())

    def numbers(self) -> DataFrame:
        """(part) with each number in a partition of its own."""
        n = len(self.paths)
        return self.spark.range(0, n, 1, max(1, n)).select(F.col("id").cast("int").alias("part"))

    def spread(self, rows: DataFrame) -> DataFrame:
        """``rows`` by their ``part``, over as many tasks as there are parts: what a task reads of a
        part is large even where the rows that ask for it are few."""
        return rows.repartition(max(1, len(self.paths)), "part")

    def located(self, *columns: str) -> DataFrame:
        """These columns of every row, and the part that holds it."""
        names = self.spark.createDataFrame(list(enumerate(self.paths)), "part int, path string")
        return self.table.select(*columns, F.input_file_name().alias("path")).join(names, "path").drop("path")


def part_batches(path: str, columns: list[str], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """A part's rows a few at a time, for tasks that needn't hold all its texts at once."""
    store, inside = file_system(path)
    with store.open_input_file(inside) as file:
        for batch in pq.ParquetFile(file).iter_batches(rows, columns=columns, use_threads=False):
            yield batch.select(columns)
