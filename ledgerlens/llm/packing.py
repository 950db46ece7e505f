"""Packing by optimal length buckets: sequences of similar length share padded batches.

Documents longer than ``max_length`` are cut into pieces. A global histogram of piece lengths
goes through dynamic programming, which chooses the bucket boundaries that minimise padding.
Inside each bucket, pieces fill batches whose padded size stays within the token budget.

The histogram holds lengths up to 256 one by one and longer ones in steps of 1/256, each bin
with its count, sum and longest length: a few thousand rows for any corpus, and boundaries are
lengths that occur. Batches are numbered across the bucket through counts of many small chunks,
so that no task holds a bucket.

Defined cases: an empty or null text has length 0 and makes one empty piece; rows with equal ids
are all packed; an empty table gives no batch.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Pieces in a chunk, numbered by one task.
CHUNK_ROWS = 50_000


def length_histogram(pieces: DataFrame) -> DataFrame:
    """(n, total, longest) for each bin of ``length``."""
    width = F.pow(F.lit(2), F.greatest(F.lit(0), F.floor(F.log2(F.greatest("length", F.lit(1)))) - 8))
    return (pieces.groupBy(width.alias("width"), F.floor(F.col("length") / width).alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("total"), F.max("length").alias("longest")))


def optimal_boundaries(longest: np.ndarray, n: np.ndarray, total: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least padding in total.

    Bins are sorted by length. best[j] is the least padding of bins 0..j-1; one more bucket
    may start anywhere and end at bin j-1."""
    bins = len(longest)
    if not bins:
        return []
    rows, tokens = np.concatenate([[0], np.cumsum(n)]), np.concatenate([[0], np.cumsum(total)])
    best, cuts = np.full(bins + 1, np.inf), []
    best[0] = 0
    for _ in range(min(buckets, bins)):
        now, cut = best.copy(), np.arange(bins + 1)  # a cut at j itself: no further bucket
        for j in range(1, bins + 1):
            cost = best[:j] + longest[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            if (least := int(cost.argmin())) < j and cost[least] < now[j]:
                now[j], cut[j] = cost[least], least
        best = now
        cuts.append(cut)
    out, j = [], bins
    for cut in reversed(cuts):
        if cut[j] != j:
            out.append(int(longest[j - 1]))
            j = int(cut[j])
    return out[::-1]


def pack(docs: DataFrame, length: Column, max_length: int = 16_384, batch_tokens: int = 262_144, buckets: int = 16,
         id_col: str = "doc_id") -> DataFrame:
    """One row per piece: id, piece (from 0), start and length in the document's tokens, padded_length
    (of its bucket), batch_id, and slot in the batch. ``length`` gives a document's tokens."""
    if batch_tokens < max_length:
        raise ValueError("batch_tokens must hold one piece of max_length")
    sized = docs.select(F.col(id_col).alias("id"), F.coalesce(length, F.lit(0)).cast("long").alias("tokens"))
    pieces = (sized.select("id", "tokens", F.explode(F.expr(f"sequence(0L, greatest(0L, tokens - 1) div {max_length})")).alias("piece"))
              .select("id", "piece", (F.col("piece") * max_length).alias("start"),
                      F.least(F.lit(max_length), F.col("tokens") - F.col("piece") * max_length).alias("length")))
    bins = sorted((r.longest, r.n, r.total) for r in length_histogram(pieces).collect())
    longest, n, total = (np.array(x, np.int64) for x in zip(*bins)) if bins else (np.zeros(0, np.int64),) * 3
    bounds = optimal_boundaries(longest, n, total, buckets) or [0]
    held = np.add.reduceat(n, np.searchsorted(longest, [-1, *bounds[:-1]], side="right")) if bins else [0]
    # Per bucket: its padded length, the rows of a batch, and the chunks that number its pieces.
    per_bucket = F.array(*[
        F.struct(*(F.lit(int(v)).cast("long").alias(k) for k, v in {
            "padded_length": b, "rows": batch_tokens // max(b, 1), "chunks": h // CHUNK_ROWS + 1}.items()))
        for b, h in zip(bounds, held)])
    bucket = F.element_at(F.filter(per_bucket, lambda b: b["padded_length"] >= F.col("length")), 1)
    order = F.xxhash64("id", "piece")
    placed = (pieces.withColumn("b", bucket).select("id", "piece", "start", "length", "b.*")
              .withColumn("chunk", F.pmod(order, F.col("chunks"))))
    counts = placed.groupBy("padded_length", "chunk", "rows").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("padded_length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("padded_length", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("padded_length", "chunk").orderBy(order, "id", "piece")
    place = F.col("offset") + F.row_number().over(within) - 1
    return (placed.join(counts, ["padded_length", "chunk"]).withColumn("place", place)
            .select(F.col("id").alias(id_col), "piece", "start", "length", "padded_length",
                    F.concat_ws("-", "padded_length", F.floor(F.col("place") / F.col("rows"))).alias("batch_id"),
                    (F.col("place") % F.col("rows")).alias("slot")))
