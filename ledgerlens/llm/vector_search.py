"""Nearest neighbours by multi-index hashing: learned binary codes, probed by substrings.

Vectors get 64-bit codes: the signs after a rotation that is learned to lose little by taking
signs. Codes are cut into four substrings, each with an index of its own. A code within a radius
of the query's has, by the pigeonhole principle, one substring within a quarter of the radius, so
probing the four indexes finds every code within the radius; those vectors are then ranked by
their inner products in double precision.

Work is a grid of tasks, each with one block of vectors and one of queries; a task keeps the k
best of its block. The radius is measured, not fixed: for some queries of each task the true
neighbours are known by brute force, and the radius takes in ``recall`` of them. A query that
finds fewer than k looks further until it has k.

Defined cases: vectors that ``usable_vectors`` leaves out neither ask nor answer; ties go to the
smaller id; with fewer than k other vectors all are returned; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.vectors import unit_sample, usable_vectors

BITS, SUBSTRINGS = 64, 4
#: The rotation is learned from this many vectors at most.
SAMPLE_ROWS = 5_000
BLOCK_ROWS, QUERY_ROWS = 32_768, 1_024
#: Queries of a task that are answered by brute force to measure the radius.
MEASURED = 64


def learn_rotation(sample: np.ndarray, steps: int = 30, seed: int = 7) -> np.ndarray:
    """A matrix after which the vectors lie close to the corners of a cube (iterative quantisation)."""
    if not len(sample):
        return np.zeros((0, BITS))
    rng = np.random.default_rng(seed)
    dims = sample.shape[1]
    axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1][:, :BITS]
    axes = np.hstack([axes, rng.normal(size=(dims, BITS - axes.shape[1])) / np.sqrt(dims)])
    x, rotation = sample @ axes, np.linalg.qr(rng.normal(size=(BITS, BITS)))[0]
    for _ in range(steps):
        u, _, v = np.linalg.svd(x.T @ np.sign(x @ rotation))
        rotation = u @ v
    return axes @ rotation


def codes(x: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return np.packbits(x @ rotation > 0, axis=1, bitorder="little").view("<u8")[:, 0]


class MultiIndex:
    """Codes by the values of each 16-bit substring."""

    def __init__(self, code: np.ndarray):
        self.code, self.tables = code, []
        for part in code.view("<u2").reshape(-1, SUBSTRINGS).T:
            values, bucket = np.unique(part, return_inverse=True)
            self.tables.append((values, bucket))

    def within(self, query: np.uint64, radius: int) -> np.ndarray:
        """Places of all codes that differ from ``query`` in at most ``radius`` bits. With radius
        4 a + b, one of the first b + 1 substrings is within a, or another one within a - 1."""
        near = np.zeros(len(self.code), bool)
        for i, (values, bucket) in enumerate(self.tables):
            reach = radius // SUBSTRINGS - (i > radius % SUBSTRINGS)
            part = np.uint16(int(query) >> 16 * i & 0xFFFF)
            near |= (np.bitwise_count(values ^ part) <= reach)[bucket] if reach >= 0 else False
        near = np.flatnonzero(near)
        return near[np.bitwise_count(self.code[near] ^ query) <= radius]


def _best(x: np.ndarray, ids: np.ndarray, places: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k places of largest inner product and these, ties to the smaller id."""
    rough = x[places] @ query
    if len(places) > k:
        least = np.partition(rough, -k)[-k]
        places = places[rough >= least - 1e-9 * (1 + abs(least))]
    exact = (x[places] * query).sum(axis=1)  # equal vectors get equal sums, wherever they stand
    order = np.lexsort((ids[places], -exact))[:k]
    return places[order], exact[order]


def search_block(rows: pd.DataFrame, queries: pd.DataFrame, rotation: np.ndarray, k: int, share: float, recall: float) -> pd.DataFrame:
    """Each query's k best in one block that holds ``share`` of all vectors."""
    out: list[tuple] = []
    if len(rows) and len(queries):
        ids, x = rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(np.float64)
        asked, q = queries["id"].to_numpy(), np.stack(queries["vector"].to_numpy()).astype(np.float64)
        index, asked_codes = MultiIndex(codes(x, rotation)), codes(q, rotation)
        typical = int(np.ceil(k * share))  # of a query's k nearest, so many lie in this block
        sample = np.argsort(asked_codes, kind="stable")[::max(1, len(q) // MEASURED)]
        gaps = [np.bitwise_count(index.code[p] ^ asked_codes[i]) for i in sample
                for p in [_best(x, ids, np.flatnonzero(ids != asked[i]), q[i], typical)[0]]]
        radius = int(np.quantile(np.concatenate(gaps), recall, method="higher")) if any(map(len, gaps)) else BITS
        for i, own in enumerate(asked):
            reach = radius
            while True:
                places = index.within(asked_codes[i], reach)
                places = places[ids[places] != own]
                if len(places) >= k or reach >= BITS:
                    break
                reach = min(BITS, reach + SUBSTRINGS)
            out.append((own, *_best(x, ids, places, q[i], k)))
        return pd.DataFrame({"query_id": np.repeat(asked, [len(p) for _, p, _ in out]),
                             "id": np.concatenate([ids[p] for _, p, _ in out]), "score": np.concatenate([s for *_, s in out])})
    return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.97, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank from 1, id, score) of the k nearest found for each row that ``is_query``
    selects, among all other rows."""
    known = usable_vectors(vectors, id_col, vector_col)
    asking = usable_vectors(vectors.where(is_query), id_col, vector_col)
    rotation = learn_rotation(unit_sample(known, SAMPLE_ROWS))
    asking = asking.where(F.size("vector") == rotation.shape[0])
    blocks, groups = known.count() // BLOCK_ROWS + 1, asking.count() // QUERY_ROWS + 1
    spread = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    own = lambda n, name: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(name)
    kind = known.schema["id"].dataType.simpleString()
    found = (known.select("id", "vector", own(blocks, "block"), spread(groups, "group")).repartition(blocks * groups, "block", "group").groupBy("block", "group")
             .cogroup(asking.select("id", "vector", spread(blocks, "block"), own(groups, "group")).repartition(blocks * groups, "block", "group").groupBy("block", "group"))
             .applyInPandas(lambda a, b: search_block(a, b, rotation, k, 1 / blocks, recall),
                            f"query_id {kind}, id {kind}, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
