"""What vector operators share: which vectors take part, and bounded samples of them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the vectors that are not null or zero, hold finite numbers only, and have
    the length that most of these have (of equally common ones, the shorter)."""
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(
        F.col("id").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                                             & F.exists("vector", lambda x: x != 0), F.lit(False)))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length.n if length else 0))


def unit_sample(vectors: DataFrame, most: int) -> np.ndarray:
    """At most ``most`` vectors, chosen by a hash of their ids, scaled to length one."""
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(most).select("vector").collect()
    x = np.array([r.vector for r in rows], np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True) if len(x) else np.zeros((0, 0))
