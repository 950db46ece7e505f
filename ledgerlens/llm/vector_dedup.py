"""Near-duplicate vectors: all pairs whose cosine reaches a threshold, compared tile by tile.

Vectors are scaled to length one and turned to their principal axes, so that the leading
dimensions hold most of each. A tile compares two blocks: products of the leading dimensions are
accumulated first, and what the rest can still add is at most the product of the two suffix
norms. Pairs that can't reach the threshold any more are given up; the few left are computed in
double precision from the original vectors. Blocks follow the angle to the first axis: no two
vectors are closer than these angles differ, so tiles too far apart are never made.

Equal vectors are one node with a number of copies, and a tile returns counts and just enough
links to connect what it found connected, so large groups of copies never become pairs.

Defined cases: vectors that ``usable_vectors`` leaves out have no links; rows without an id are
left out of the result's links as well and are their own component (null).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.links import spanning_stars
from ledgerlens.llm.store import stored
from ledgerlens.llm.vectors import unit_sample, usable_vectors
from ledgerlens.operators.graph import components

#: The axes, which only decide how early pairs are given up, come from this many vectors at most.
SAMPLE_ROWS = 5_000
BLOCK_ROWS = 8_192
#: Dimensions accumulated in each step.
STEP = 16
#: More than the rounding of single precision can take from a bound.
SLACK = 1e-4


def principal_axes(sample: np.ndarray) -> np.ndarray:
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1] if len(sample) else np.zeros((0, 0))


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``a`` and ``b`` (original vectors) whose cosine reaches the threshold, a bounded
    number at a time; if both are the same block, each pair once."""
    (ua, na), (ub, nb) = ((x / n, n) for x in (a, b) for n in [np.linalg.norm(x, axis=1, keepdims=True)])
    ra, rb = (ua @ axes).astype(np.float32), (ub @ axes).astype(np.float32)
    cuts = [*range(STEP, ra.shape[1], STEP)]

    def leading(r: np.ndarray, start: int, stop: int) -> np.ndarray:
        """These dimensions, and as a last one the norm of all that follow."""
        return np.hstack([r[:, start:stop], np.linalg.norm(r[:, stop:], axis=1, keepdims=True)])

    first = cuts[0] if cuts else ra.shape[1]
    la, lb = leading(ra, 0, first), leading(rb, 0, first).T.copy()
    for start in range(0, len(ra), 512):
        i, j = np.nonzero(la[start:start + 512] @ lb >= threshold - SLACK)
        i += start
        if same:
            i, j = i[i < j], j[i < j]
        for part in range(0, len(i), 200_000):
            p, q = i[part:part + 200_000], j[part:part + 200_000]
            total = np.einsum("ij,ij->i", ra[p, :first], rb[q, :first])
            for s, e in zip(cuts, [*cuts[1:], ra.shape[1]]):
                total = total + np.einsum("ij,ij->i", ra[p, s:e], rb[q, s:e])
                rest = np.linalg.norm(ra[p, e:], axis=1) * np.linalg.norm(rb[q, e:], axis=1)
                alive = total + rest >= threshold - SLACK
                p, q, total = p[alive], q[alive], total[alive]
            cosine = (a[p] * b[q]).sum(axis=1) / (na[p, 0] * nb[q, 0])
            if (close := cosine >= threshold).any():
                yield p[close], q[close]


def compare_tile(rows: pd.DataFrame, axes: np.ndarray, threshold: float) -> pd.DataFrame:
    """For each node with a link in this tile: its number of linked vectors in it (copies
    counted), and a node that it is connected to."""
    rows = rows.sort_values("node", ignore_index=True)
    first = np.flatnonzero(rows["block"] == rows["low"])
    second = np.flatnonzero(rows["block"] == rows["high"])
    x, copies, node = np.stack(rows["vector"].to_numpy()).astype(np.float64), rows["copies"].to_numpy(), rows["node"].to_numpy()
    n = len(rows)
    links, other = np.zeros(n), np.arange(n)
    members = roots = np.zeros(0, np.int64)
    for i, j in close_pairs(x[first], x[second], axes, threshold, rows["low"][0] == rows["high"][0]):
        i, j = first[i], second[j]
        links += np.bincount(i, copies[j], n) + np.bincount(j, copies[i], n)
        members, roots = spanning_stars(n, np.concatenate([members, i]), np.concatenate([roots, j]))
    other[members] = roots
    linked = np.flatnonzero(links)
    return pd.DataFrame({"node": node[linked], "links": links[linked].astype(np.int64), "other": node[other[linked]]})


def link_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept) for every row: the number of other vectors whose cosine
    with it is at least ``threshold``, the smallest id that links reach, and whether it is that one."""
    known = usable_vectors(vectors, id_col, vector_col).select(
        "id", "vector", F.xxhash64("vector").alias("k1"), F.xxhash64(F.lit(1), "vector").alias("k2"))
    nodes = known.groupBy("k1", "k2").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
    axes = principal_axes(unit_sample(known, SAMPLE_ROWS))
    lead = [float(v) for v in axes[:, 0]] if len(axes) else []
    dot = F.aggregate(F.zip_with("vector", F.array(*map(F.lit, lead)), lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v) if lead else F.lit(0.0)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v))
    nodes = stored(nodes.withColumn("angle", F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), dot / norm)))), "vector-nodes")
    n_blocks = nodes.count() // BLOCK_ROWS + 1
    steps = [i / n_blocks for i in range(1, n_blocks)]
    inner = nodes.agg(F.percentile_approx("angle", steps, 10_000)).first()[0] if steps else []
    starts, far = [-1.0, *(inner or [])], float(np.arccos(np.clip(threshold, -1, 1))) + 1e-6
    ends = [*starts[1:], 4.0]
    # Each block meets itself and the later blocks up to the last that starts within reach.
    last = [max(j for j in range(len(starts)) if starts[j] <= e + far) for e in ends]
    least = [min(i for i in range(len(starts)) if last[i] >= j) for j in range(len(starts))]
    at = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("block") + 1)
    block = F.size(F.filter(F.array(*map(F.lit, starts)), lambda s: s <= F.col("angle"))) - 1
    placed = nodes.select("node", "copies", "vector", block.alias("block"))
    tiles = (placed.withColumn("with", F.explode(F.sequence(at(least), at(last))))
             .withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with")).drop("with"))
    kind = known.schema["id"].dataType.simpleString()
    found = stored(tiles.repartition(sum(j - i + 1 for i, j in enumerate(last)), "low", "high").groupBy("low", "high").applyInPandas(
        lambda rows: compare_tile(rows, axes, threshold), f"node {kind}, links long, other {kind}"), "vector-links")
    groups = components(found, "node", "other")
    per_node = (nodes.select("k1", "k2", "node", "copies")
                .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
                .select("k1", "k2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                        F.coalesce("component", "node").alias("component_id")))
    linked = (known.join(per_node, ["k1", "k2"]).where("n_links > 0").groupBy(F.col("id").alias(id_col))
              .agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id")))
    return (vectors.select(id_col).join(linked, id_col, "left")
            .select(id_col, F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", id_col).alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
