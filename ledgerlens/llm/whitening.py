"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation of their centred matrix.

With the centred vectors as the rows of X, two sets of orthonormal vectors grow in turns: left ones
from X times the newest right ones, right ones from X transposed times the newest left ones. Each
new vector is made orthogonal to all earlier ones of its side, twice. In these bases X is a small
bidiagonal matrix, whose singular vectors and values give the components and their deviations.

The vectors come in blocks of as many as there are components wanted. So the table is read a few
times instead of once for each dimension, and components of equal deviation are all found. A left
vector has an entry for every row of X and stays in the tasks: it equals X times a short vector, from
which a task forms the entries of its own rows. Only sums as wide as a vector reach the driver.

Entries are first rounded down to whole multiples of 1 / ``scale``, so that sums and squared
distances are exact. Each distinct rounded vector counts once, however often it is repeated.

Defined cases: a vector that is null, or holds nulls or numbers that are not finite, has no row in
the result; nor has one whose length differs from the most common length (of equally common ones,
the shorter). A zero vector is a vector like others. Directions without variance (a deviation below
1e-7 of the largest) are no components, so equal vectors, one vector or an empty table give no rows. Rows with null or equal ids are each
whitened. Other columns are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.store import stored

#: What a component still lacks, as a share of the largest deviation, when no further vectors are needed.
SETTLED = 1e-13
#: Whole numbers are held within this, far beyond any real vector, so that differences fit 64 bits.
WIDEST = float(1 << 61)
OUTPUT = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def rounded(vector: str | Column, scale: float, shift: int) -> Column:
    """Each entry as floor(scale × entry) + shift."""
    whole = lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(WIDEST)), F.lit(-WIDEST)))
    return F.transform(vector, lambda c: whole(c) + F.lit(shift).cast("long"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part(x)`` over all batches x of whole-number vectors; ``kind`` is long or double."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = part(_matrix(batch)) if total is None else total + part(_matrix(batch))
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["place", "value"])

    sums = rows.mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r.value for r in sorted(sums)])


@dataclass(frozen=True)
class Centre:
    """The number of vectors and their exact sums, to centre vectors without losing digits."""

    n: int
    sums: list[int]

    @classmethod
    def of(cls, rows: DataFrame) -> Centre:
        """Entries are summed in halves of 32 bits, which can't overflow."""
        halves = summed(rows, lambda x: np.concatenate([[len(x)], (x >> 32).sum(0), (x & 0xFFFFFFFF).sum(0)]), "long").tolist()
        width = len(halves) // 2
        return cls(halves[0] if halves else 0, [(a << 32) + b for a, b in zip(halves[1:width + 1], halves[width + 1:])])

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole = [s // self.n for s in self.sums]
        return (x - np.array(whole, np.int64)) - np.array([(s - w * self.n) / self.n for s, w in zip(self.sums, whole)])

    def distances(self, x: np.ndarray) -> list[Decimal | None]:
        """For each vector the sum of (n × entry - sum of entries)², exact; null beyond 38 digits."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest, apart = [s % self.n for s in self.sums], x - whole
        if len(x) and np.abs(apart).max() >= 1 << 20 or self.n >= 1 << 32:
            apart, rest = apart.astype(object), np.array(rest, object)
        else:
            rest = np.array(rest, np.int64)
        constant, n = sum(int(r) ** 2 for r in rest), self.n
        found = ((apart * apart).sum(1).tolist(), (apart * rest).sum(1).tolist())
        exact = (n * n * a - 2 * n * b + constant for a, b in zip(*found))
        return [Decimal(v) if v < 10 ** 38 else None for v in exact]


def _independent(gram: np.ndarray, largest: float) -> tuple[np.ndarray, np.ndarray]:
    """From the inner products of some columns: a matrix that makes orthonormal columns of them, and
    the one that gives the columns back. Directions with no more than rounding errors are left out."""
    values, vectors = np.linalg.eigh((gram + gram.T) / 2)
    kept = values > 1e-14 * largest
    root = np.sqrt(values[kept])
    return vectors[:, kept] / root, root[:, None] * vectors[:, kept].T


def _new_directions(block: np.ndarray, basis: np.ndarray, least: float) -> np.ndarray:
    """Orthonormal columns for what ``block`` has beyond ``basis``, where that is longer than ``least``."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
    left, sizes, _ = np.linalg.svd(block, full_matrices=False)
    new = left[:, sizes > least]
    return np.linalg.qr(new - basis @ (basis.T @ new))[0]


def principal_components(rows: DataFrame, centre: Centre, most: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray, float]:
    """Unit vectors as columns, by falling deviation; the deviations; the variance in all directions.
    ``rows`` has column x, distinct whole-number vectors."""
    width = len(centre.sums)
    total = float(summed(rows, lambda x: np.array([(centre.centred(x) ** 2).sum()]), "double")[0])
    right = np.zeros((width, 0))
    # The left vectors are X @ left; returned is X transposed times them; small is X in both bases.
    left, returned, small = np.zeros((width, 0)), np.zeros((width, 0)), np.zeros((0, 0))
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, min(most, width))))[0] if total else right
    while block.shape[1]:
        known = left.shape[1]

        def forth(x: np.ndarray, side=np.hstack([left, block])) -> np.ndarray:
            """X times the new right vectors: inner products with the left vectors and with one another."""
            images = centre.centred(x) @ side
            return (images.T @ images[:, known:]).ravel()

        told = summed(rows, forth, "double").reshape(-1, block.shape[1])
        overlap, gram = told[:known], told[known:]
        turn, lengths = _independent(gram - overlap.T @ overlap, gram.trace())
        new = (block - left @ overlap) @ turn

        def back(x: np.ndarray, side=np.hstack([left, new])) -> np.ndarray:
            """X transposed times the new left vectors, then their inner products with all left ones."""
            x = centre.centred(x)
            images = x @ side
            return (np.hstack([x, images]).T @ images[:, known:]).ravel()

        if new.shape[1]:
            told = summed(rows, back, "double").reshape(-1, new.shape[1])
            image, again, gram = told[:width], told[width:width + known], told[width + known:]
            turn, scale = _independent(gram - again.T @ again, gram.trace())
            image = (image - returned @ again) @ turn
            overlap, lengths = overlap + again @ lengths, scale @ lengths
            left, returned = np.hstack([left, (new - left @ again) @ turn]), np.hstack([returned, image])
        else:
            image = new
        small = np.block([[small, overlap], [np.zeros((len(lengths), small.shape[1])), lengths]])
        right = np.hstack([right, block])
        turned, deviations, mixed = np.linalg.svd(small)
        unseen = returned - right @ (right.T @ returned)
        if np.linalg.norm(unseen @ turned[:, :most]) <= SETTLED * deviations[0]:
            break
        block = _new_directions(image, right, SETTLED * np.sqrt(total))
    if not total:
        return right, np.zeros(0), 0.0
    found = int((deviations[:most] > 1e-7 * deviations[0]).sum())
    return right @ mixed[:found].T, deviations[:found] / np.sqrt(centre.n), total / centre.n


def whiten(df: DataFrame, components: int = 16, scale: float = 64.0, shift: int = 0, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """(id_col, component, n, deviation, whitened, explained, identity_error) for every vector and each
    of the ``components`` directions of largest variance, numbered from 1.

    ``n`` is the number of distinct vectors, ``deviation`` the exact sum over dimensions of
    (n × entry - sum of entries)², ``whitened`` the centred vector's part along the component in
    standard deviations, ``explained`` the component's share of the variance, and ``identity_error``
    how far the covariance of the whitened distinct vectors is from the identity, as measured."""
    usable = F.coalesce(F.forall(vector_col, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf"))), F.lit(False))
    rows = df.where(usable).select(F.col(id_col).alias("id"), rounded(vector_col, scale, shift).alias("x"))
    length = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    kind = f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, {OUTPUT}"
    if length is None or not length["size"]:
        return df.sparkSession.createDataFrame([], kind)
    rows = rows.where(F.size("x") == length["size"])
    distinct = stored(rows.select("x").distinct(), "whitening")
    centre = Centre.of(distinct)
    directions, deviations, variance = principal_components(distinct, centre, components)
    project, k, n = directions / deviations, len(deviations), centre.n
    if not k:
        return df.sparkSession.createDataFrame([], kind)

    def covariance(x: np.ndarray) -> np.ndarray:
        white = centre.centred(x) @ project
        return np.concatenate([white.sum(0), (white.T @ white).ravel()])

    sums = summed(distinct, covariance, "double") / n
    error = float(np.abs(sums[k:].reshape(k, k) - np.outer(sums[:k], sums[:k]) - np.eye(k)).max())
    explained = deviations ** 2 / variance

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not (size := batch.num_rows):
                continue
            x = _matrix(batch)
            each = pa.array(np.repeat(np.arange(size), k))
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)),
                pa.array(np.full(size * k, n)), pa.array(centre.distances(x), pa.decimal128(38, 0)).take(each),
                pa.array((centre.centred(x) @ project).ravel()), pa.array(np.tile(explained, size)),
                pa.array(np.full(size * k, error))],
                names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, kind)
