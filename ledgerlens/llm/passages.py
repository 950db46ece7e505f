"""Repeated passages, found by sparse suffix arrays.

A passage is repeated if at least ``length`` of its words stand in a row elsewhere, in another
document or in the same one. Comparing the suffixes at all words would cost many times the text, so only some are
retained: those whose first ``PREFIX`` words have the least hash in some window of ``length``
words. The content alone selects them, so equal passages retain equal suffixes.

1. Each part of the corpus lists its retained suffixes' prefixes. They are sorted, and suffixes
   with an equal neighbour go on.
2. These are extended to the left and right to the windows of ``length`` words around them; the
   windows are sorted and compared with their neighbours in turn. Each learns where its text
   occurs first: in the smallest id, at the smallest place.
3. Overlapping repeated windows join into passages of any length.

Both comparisons are split by hash. A part sends each distinct value once, with its first place,
so a passage that a third of all documents share is one row a part. Texts never move.

Defined cases: words end at ASCII white space; null texts, texts under ``length`` words and rows
without an id have no passages; with equal ids, the rows count as places of one document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.store import Parts, part_batches, stored, unused
from ledgerlens.llm.units import text_slices

PREFIX = 25
#: Bytes of text hashed at once. A task holds some fifty bytes for each.
SLICE = 500_000
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
NEVER = np.uint64(2**64 - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def _reach(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick over x[i:i + width] for every i where it fits."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x, done = pick(x[:-step], x[step:]), done + step
    return x


class Words:
    """Hashes of all runs of words of some texts, through one running hash of their bytes."""

    def __init__(self, texts: list[str | None]):
        words = [(t or "").encode().split() for t in texts]
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        line = np.frombuffer(b" ".join([x for w in words for x in w]) + b" ", np.uint8)
        self.ends = np.flatnonzero(line == 32) if len(line) > 1 else np.zeros(0, np.int64)
        self.starts = np.concatenate([[0], self.ends[:-1] + 1]) if len(self.ends) else self.ends
        # With powers falling from the start, dividing by a run's first power is a product with its inverse.
        letters = _mixed(np.arange(1, 257, dtype=np.uint64) * BASE)[line]
        self._powers = _powers(BASE, len(line) + 1)
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(letters * self._powers[:-1], dtype=np.uint64)])
        self._inverse = _powers(np.uint64(pow(int(BASE), -1, 1 << 64)), len(line) + 1)
        self.doc = np.repeat(np.arange(len(texts)), self.sizes)

    def runs(self, length: int) -> np.ndarray:
        """The hash of the ``length`` words from each word on; NEVER where the text ends before."""
        n = len(self.starts) - length + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        a, b = self.starts[:n], self.ends[length - 1:]
        out = _mixed((self._sums[b] - self._sums[a]) * self._inverse[a]) >> np.uint64(1)
        out[self.doc[:n] != self.doc[length - 1:]] = NEVER
        return out

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Places of all windows of ``length`` words, their hashes and the prefixes that they
        retain; and the prefixes of all suffixes retained."""
        prefix, whole = self.runs(PREFIX), self.runs(length)
        width = length - PREFIX + 1
        if not len(whole):
            return (np.zeros(0, np.int64), *[np.zeros(0, np.uint64)] * 3)
        least = _reach(prefix, width, np.minimum)
        inside = whole != NEVER
        edge = np.zeros(width - 1, np.uint64)
        asked = _reach(np.concatenate([edge, np.where(inside, least, 0), edge]), width, np.maximum)
        at = np.flatnonzero(inside)
        return at, whole[at], least[at], prefix[(asked == prefix) & (prefix != NEVER)]


_cache: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    if len(_cache.get(int(base), ())) < n:
        _cache[int(base)] = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n * 5 // 4, base)]), dtype=np.uint64)
    return _cache[int(base)][:n]


def _sent(part: int, keys: np.ndarray, shards: int, **more: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sorted keys and what belongs to them, one row a shard."""
    shard = (keys % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    columns = {"keys": keys, **more}
    rows = {k: [v[order[a:b]].tobytes() for a, b in zip(cuts, cuts[1:]) if b > a] for k, v in columns.items()}
    held = np.flatnonzero(np.diff(cuts))
    yield pa.RecordBatch.from_pydict({"shard": pa.array(held, pa.int32()), "part": pa.array([part] * len(held), pa.int32()),
                                      **{k: pa.array(v, pa.binary()) for k, v in rows.items()}})


def _unpacked(table: pa.Table, name: str, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in table[name].to_pylist() if x is not None]


def _retained(batches: Iterator[pa.RecordBatch], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct prefixes of the retained suffixes, and 2 for those that occur again."""
    found = [Words(p.column("text").to_pylist()).windows(length)[3] for p in text_slices(batches, "text", SLICE)]
    keys, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
    return keys, np.minimum(n, 2).astype(np.int64)


def _windows(batches: Iterator[pa.RecordBatch], length: int, prefixes: np.ndarray) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray, np.ndarray]]:
    """For each slice of the texts: its windows around suffixes with these (sorted) prefixes."""
    for part in text_slices(batches, "text", SLICE):
        words = Words(part.column("text").to_pylist())
        at, whole, least, _ = words.windows(length)
        kept = _within(least, prefixes)
        yield part, words, at[kept], whole[kept]


def _within(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.searchsorted(known, values).clip(max=len(known) - 1)] == values


def _places(part: pa.RecordBatch, words: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and word numbers of these places."""
    doc = words.doc[at]
    return part.column("id").to_numpy(zero_copy_only=False)[doc], at - words.first[doc]


def _firsts(keys: np.ndarray, ids: np.ndarray, places: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each distinct key once, with its first place and its number of places."""
    order = np.lexsort((places, ids, keys))
    keys, ids, places = keys[order], ids[order], places[order]
    start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[start], ids[start], places[start], np.add.reduceat(n[order], start) if len(start) else n


def repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, passages, later) for each document with a repeated passage: word ranges [start, end) of
    all repeated passages, and of those parts whose text occurs earlier too. Ids are integers."""
    if length <= PREFIX:
        raise ValueError(f"length must exceed {PREFIX} words")
    parts = Parts(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null"), "passage-parts")
    paths = parts.paths
    shards = min(len(paths), 4_096) or 1
    read = lambda part: part_batches(paths[part], ["id", "text"])

    def retain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.column("part").to_pylist():
                keys, n = _retained(read(part), length)
                yield from _sent(part, keys, shards, n=n)

    def recurring(rows: pa.Table) -> pa.Table:
        keys, n = _unpacked(rows, "keys", "<u8"), _unpacked(rows, "n", "<i8")
        distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
        again = distinct[np.bincount(places, np.concatenate(n)) > 1]
        return pa.table({"part": rows["part"], "keys": pa.array([k[_within(k, again)].tobytes() for k in keys], pa.binary())})

    suffixes = parts.numbers().mapInArrow(retain, "shard int, part int, keys binary, n binary")
    suffixes = stored(suffixes.repartition(shards, "shard").groupBy("shard").applyInArrow(recurring, "part int, keys binary"), "passage-suffixes")

    def extend(key: tuple, rows: pa.Table) -> pa.Table:
        part, prefixes = key[0].as_py(), np.sort(np.concatenate(_unpacked(rows, "keys", "<u8")))
        found = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)]
        for batch, words, at, whole in _windows(read(part), length, prefixes):
            found.append(_firsts(whole, *_places(batch, words, at), np.ones(len(at), np.int64)))
        keys, ids, places, n = _firsts(*map(np.concatenate, zip(*found)))
        return pa.Table.from_batches(_sent(part, keys, shards, ids=ids, places=places, n=n))

    def compare(rows: pa.Table) -> pa.Table:
        keys = _unpacked(rows, "keys", "<u8")
        known, ids, places, n = _firsts(np.concatenate(keys), *(np.concatenate(_unpacked(rows, c, "<i8")) for c in ("ids", "places", "n")))
        known, ids, places = known[n > 1], ids[n > 1], places[n > 1]
        out = {"keys": [], "ids": [], "places": []}
        for k in keys:
            k = k[_within(k, known)]
            at = np.searchsorted(known, k)
            for name, v in (("keys", k), ("ids", ids[at]), ("places", places[at])):
                out[name].append(v.tobytes())
        return pa.table({"part": rows["part"], **{k: pa.array(v, pa.binary()) for k, v in out.items()}})

    windows = parts.spread(suffixes).groupBy("part").applyInArrow(extend, "shard int, part int, keys binary, ids binary, places binary, n binary")
    windows = stored(windows.repartition(shards, "shard").groupBy("shard").applyInArrow(compare, "part int, keys binary, ids binary, places binary"), "passage-windows")

    def join(key: tuple, rows: pa.Table) -> pa.Table:
        keys, ids, places = (np.concatenate(_unpacked(rows, c, k)) for c, k in (("keys", "<u8"), ("ids", "<i8"), ("places", "<i8")))
        order = np.argsort(keys)
        keys, ids, places = keys[order], ids[order], places[order]
        out: dict[str, list] = {"id": [], "passages": [], "later": []}
        for batch in text_slices(read(key[0].as_py()), "text", SLICE):
            words = Words(batch.column("text").to_pylist())
            at, whole, _, _ = words.windows(length)
            at = at[kept := _within(whole, keys)]
            own, place = _places(batch, words, at)
            known = np.searchsorted(keys, whole[kept])
            later = (ids[known] != own) | (places[known] != place)
            spans, gone = (_ranges(words, x, length) for x in (at, at[later]))
            names = batch.column("id").to_pylist()
            for doc, ranges in spans.items():
                out["id"].append(names[doc])
                out["passages"].append(ranges)
                out["later"].append(gone.get(doc, []))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"id": pa.array(out["id"], pa.int64()), "passages": pa.array(out["passages"], kind), "later": pa.array(out["later"], kind)})

    ranges = "array<struct<start: long, end: long>>"
    return (parts.spread(windows).groupBy("part").applyInArrow(join, f"id long, passages {ranges}, later {ranges}")
            .withColumnRenamed("id", id_col))


def _ranges(words: Words, at: np.ndarray, length: int) -> dict[int, list[dict]]:
    """Per text: the joined ranges of windows that start at these places."""
    out: dict[int, list[dict]] = {}
    if len(at):
        doc = words.doc[at]
        new = np.flatnonzero(np.concatenate([[True], (at[1:] > at[:-1] + length) | (doc[1:] != doc[:-1])]))
        last = np.append(new[1:], len(at)) - 1
        for d, a, b in zip(doc[new].tolist(), at[new].tolist(), (at[last] + length).tolist()):
            first = int(words.first[d])
            out.setdefault(d, []).append({"start": a - first, "end": b - first})
    return out


def without_ranges(text: str, ranges: list) -> str:
    """``text`` without these word ranges; what separates other words stays."""
    words = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    kept, at = [], 0
    for r in ranges:
        kept.append(text[at:words[r["start"]][0]])
        at = words[r["end"]][0] if r["end"] < len(words) else len(text)
    return "".join([*kept, text[at:]])


def drop_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the passages that occur earlier; documents of which nothing is left go."""
    cut_id, cut_ranges = unused("cut_id", docs.columns), unused("cut_ranges", docs.columns)
    later = repeated_passages(docs, length, id_col, text_col).where(F.size("later") > 0).select(
        F.col(id_col).alias(cut_id), F.col("later").alias(cut_ranges))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([t if r is None else without_ranges(t, r) for t, r in zip(texts, ranges)], dtype=object)

    joined = docs.join(later, F.col(id_col) == F.col(cut_id), "left")
    shorter = joined.where(F.col(cut_id).isNotNull()).withColumn(text_col, cut(text_col, cut_ranges)).where(F.trim(text_col) != "")
    return joined.where(F.col(cut_id).isNull()).unionByName(shorter).select(*docs.columns)
