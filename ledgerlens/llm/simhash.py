"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked at a few differing bits.

Two fingerprints with at most ``max_bits`` differing bits are cut into so few segments that one
of them differs in one bit at most (4 bits: 3 segments). Each fingerprint is indexed under its
segments' variants with one bit left out; fingerprints that share a variant are compared in
full. Documents with equal fingerprints are one node from the start, and each task returns only
enough links to connect what it found connected, so a large group of copies stays small.

Defined cases: a null text and one without words have fingerprint zero; fewer words than a
shingle holds make one shingle; rows without an id take part and keep a null component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.links import spanning_stars
from ledgerlens.llm.store import stored
from ledgerlens.llm.units import text_slices
from ledgerlens.operators.graph import components

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SEED = 42
#: Variant rows that one task compares.
SHARD_ROWS = 400_000


def fingerprint(text: str | None, shingle: int) -> int:
    """A bit is set if over half of the shingles' XXH64 hashes have it. Only A-Z are lower-cased,
    and words end at ASCII white space."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    spans = zip(starts[:len(words) - last].tolist(), ends[last:].tolist())
    total, n = np.zeros(64, np.int64), len(words) - last
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in spans), np.uint64, n)
    for part in np.array_split(hashes, n // 100_000 + 1):
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint as a signed 64-bit integer) of every document's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            found = np.array([fingerprint(t, shingle) for t in rows.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {docs.schema[id_col].dataType.simpleString()}, fingerprint long")


def segment_masks(max_bits: int) -> list[int]:
    """For each bit: its segment's bits without it."""
    n = max_bits // 2 + 1
    ends = [64 * i // n for i in range(n + 1)]
    return [((1 << b) - (1 << a)) & ~(1 << bit) for a, b in zip(ends, ends[1:]) for bit in range(a, b)]


def _close_pairs(fp: np.ndarray, run: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places that connect what is linked inside each run; ``fp`` is sorted by run."""
    left, right = [], []
    starts = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))
    sizes = np.diff(np.append(starts, len(run)))
    small = np.repeat(sizes <= 16, sizes)
    for lag in range(1, int(sizes[sizes <= 16].max(initial=1))):
        a = np.flatnonzero(small[:-lag] & (run[:-lag] == run[lag:]))
        a = a[np.bitwise_count(fp[a] ^ fp[a + lag]) <= max_bits]
        left.append(a)
        right.append(a + lag)
    for start, size in zip(starts[sizes > 16], sizes[sizes > 16]):
        open_, queue = np.arange(start, start + size), []
        while len(open_):  # whatever is reached once is never compared again as a neighbour
            if not queue:
                queue, open_ = [open_[0]], open_[1:]
            at = queue.pop()
            near = np.bitwise_count(fp[open_] ^ fp[at]) <= max_bits
            queue.extend(reached := open_[near])
            left.append(np.full(len(reached), at))
            right.append(reached)
            open_ = open_[~near]
    return np.concatenate([*left, np.zeros(0, int)]).astype(int), np.concatenate([*right, np.zeros(0, int)]).astype(int)


def fingerprint_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """(left, right) node ids that connect the nodes (node, fingerprint) whose fingerprints
    differ, each from some other one, in at most ``max_bits`` bits. Fingerprints are distinct."""
    masks = segment_masks(max_bits)
    n_shards = max(1, nodes.count() * len(masks) // SHARD_ROWS + 1)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    variants = (nodes.select("node", "fingerprint", F.posexplode(F.array(*map(F.lit, signed))).alias("bit", "mask"))
                .select(F.pmod(F.xxhash64("bit", F.expr("fingerprint & mask")), F.lit(n_shards)).alias("shard"),
                        F.col("bit").cast("short").alias("bit"), "fingerprint", "node"))
    kind = nodes.schema["node"].dataType.simpleString()

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        fp, bit = rows["fingerprint"].to_numpy().view(np.uint64), rows["bit"].to_numpy()
        kept = fp & np.array(masks, np.uint64)[bit]
        order = np.lexsort((kept, bit))
        fp, bit, kept, node = fp[order], bit[order], kept[order], rows["node"].to_numpy()[order]
        run = np.cumsum(np.concatenate([[0], (bit[1:] != bit[:-1]) | (kept[1:] != kept[:-1])]))
        a, b = _close_pairs(fp, run, max_bits)
        names, place = np.unique(node, return_inverse=True)
        a, b = spanning_stars(len(names), place[a], place[b])
        return pd.DataFrame({"left": names[b], "right": names[a]})

    return variants.repartition(n_shards, "shard").groupBy("shard").applyInPandas(link, f"left {kind}, right {kind}")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: id, fingerprint (signed) and component, the smallest id that links
    of at most ``max_bits`` differing bits reach from it, itself included."""
    found = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    nodes = found.groupBy("fingerprint").agg(F.min("id").alias("node")).where("node is not null")
    groups = components(fingerprint_links(nodes, max_bits), "left", "right")
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))
    return (found.join(named, "fingerprint", "left")
            .select(F.col("id").alias(id_col), "fingerprint", F.when(F.col("id").isNotNull(), F.col("component")).alias("component")))


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id") -> DataFrame:
    """The documents with the smallest id of each group, and those without an id."""
    groups = near_duplicates(docs, shingle, max_bits, id_col)
    others = groups.where(F.col(id_col) != F.col("component")).select(id_col)
    return docs.join(others, id_col, "left_anti")
