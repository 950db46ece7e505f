"""Byte-level BPE on numpy matrices: encode texts by the ranks of a vocabulary, and decode.

Pieces of equal length form a matrix, one row a piece, one column a token (first a byte each).
In each round every row merges its leftmost pair of least rank; as each row then loses exactly
one column, the matrix closes up by one compaction. Pairs are looked up in an open-addressing
hash table held in arrays. Rows without a pair left are done. Pieces over ``LONG`` bytes would
need as many rounds as bytes and go through a heap instead, which finds the same merges.

Defined cases: a null or empty text has no ids and decodes to no bytes; text that holds strings
of special tokens is ordinary text.
"""

from __future__ import annotations

import base64
import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.units import UnitEncoder, joined, text_slices

#: Splits text into the pieces that are encoded separately (the pattern published with GPT-2).
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG = 200
NONE = np.int64(1 << 40)  # sorts after every token id


class Vocabulary:
    """Token bytes by rank, and the table of pairs that merge into a token."""

    def __init__(self, content: bytes):
        """``content``: lines of a base64 token and its rank."""
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines()) if a}
        self.tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.byte = np.array([self.ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = {(self.ranks[t[:i]] << 20 | self.ranks[t[i:]]): r for t, r in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks}
        bits = max(4, (2 * len(pairs)).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys, self._merged = np.full(1 << bits, -1, np.int64), np.full(1 << bits, NONE)
        keys, merged = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int64)
        slot = self._slot(keys)
        while len(keys):  # each round one key settles in each free slot, the others move on
            free = self._keys[slot] == -1
            self._keys[slot[free]] = keys[free]
            placed = self._keys[slot] == keys
            self._merged[slot[placed]] = merged[placed]
            keys, merged, slot = keys[~placed], merged[~placed], slot[~placed] + 1 & self._mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, NONE where there is none."""
        keys = left << 20 | right
        slot = self._slot(keys)
        out, found = self._merged[slot], self._keys[slot]
        open_ = np.flatnonzero((found != keys) & (found != -1))
        out[found != keys] = NONE
        while len(open_):
            slot[open_] = slot[open_] + 1 & self._mask
            found = self._keys[slot[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self._merged[slot[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out


def _merge_rows(v: Vocabulary, pieces: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``pieces``, all of one length, and their rows of ids, as they are done."""
    ids = v.byte[np.frombuffer(b"".join(pieces), np.uint8)].reshape(len(pieces), -1)
    place = np.arange(len(pieces))
    pair = v.merged(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(pieces), -1)
    while ids.shape[1] > 1 and len(ids):
        at = pair.argmin(axis=1)
        best = pair[np.arange(len(ids)), at]
        if (done := best == NONE).any():
            yield place[done], ids[done]
            place, ids, pair, at, best = (x[~done] for x in (place, ids, pair, at, best))
            if not len(ids):
                return
        n, rows = len(ids), np.arange(len(ids))
        ids[rows, at] = best
        ids, pair = (x[np.arange(x.shape[1]) != drop[:, None]]
                     .reshape(n, x.shape[1] - 1) for x, drop in ((ids, at + 1), (pair, at)))
        left, right = at > 0, at < pair.shape[1]
        pair[rows[left], at[left] - 1] = v.merged(ids[rows[left], at[left] - 1], best[left])
        pair[rows[right], at[right]] = v.merged(best[right], ids[rows[right], at[right] + 1])
    if len(ids):
        yield place, ids


def _merge_long(v: Vocabulary, piece: bytes) -> list[int]:
    ids, n = [v.ranks[bytes([b])] for b in piece], len(piece)
    after, before = [*range(1, n), -1], [*range(-1, n - 1)]
    pair = lambda i: v.ranks.get(v.tokens[ids[i]] + v.tokens[ids[after[i]]]) if after[i] >= 0 else None
    heap = [(r, i) for i in range(n) if (r := pair(i)) is not None]
    heapq.heapify(heap)
    while heap:
        rank, i = heapq.heappop(heap)
        if ids[i] < 0 or pair(i) != rank:
            continue
        gone = after[i]
        ids[i], after[i], ids[gone] = rank, after[gone], -1
        if after[i] >= 0:
            before[after[i]] = i
        for j in (i, before[i]):
            if j >= 0 and (r := pair(j)) is not None:
                heapq.heappush(heap, (r, j))
    return [i for i in ids if i >= 0]


def encode_pieces(v: Vocabulary, pieces: list[bytes]) -> list[bytes]:
    """Each piece's ids as little-endian 32-bit integers."""
    out, by_length = [b""] * len(pieces), {}
    for i, p in enumerate(pieces):
        if (rank := v.ranks.get(p)) is not None:
            out[i] = rank.to_bytes(4, "little")
        elif len(p) > LONG:
            out[i] = np.array(_merge_long(v, p), "<i4").tobytes()
        else:
            by_length.setdefault(len(p), []).append(i)
    for same in by_length.values():
        for place, ids in _merge_rows(v, [pieces[i] for i in same]):
            raw, width = ids.astype("<i4").tobytes(), 4 * ids.shape[1]
            for k, i in enumerate(place.tolist()):
                out[same[i]] = raw[k * width:(k + 1) * width]
    return out


def text_encoder(v: Vocabulary) -> UnitEncoder:
    split = regex.compile(PATTERN).findall

    def encode(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        cut = [[p.encode() for p in split(u)] for u in units]
        pieces = list(set().union(*cut))
        known = dict(zip(pieces, encode_pieces(v, pieces), strict=True))
        return joined([b"".join([known[p] for p in x]) for x in cut])

    return UnitEncoder(encode)


_encoders: dict[int, tuple[Vocabulary, UnitEncoder]] = {}


def _encoder(content: bytes) -> tuple[Vocabulary, UnitEncoder]:
    """One for each worker process, so that later tasks find known units."""
    if (key := hash(content)) not in _encoders:
        _encoders[key] = (v := Vocabulary(content)), text_encoder(v)
    return _encoders[key]


def _broadcast(df: DataFrame, ranks_file: str):
    with open(ranks_file, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(df: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, token_ids array<int>) for every row, whole texts, no special tokens."""
    ranks = _broadcast(df, ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            ids, ends = _encoder(ranks.value)[1](rows.column("text"))
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.ListArray.from_arrays(ends.astype(np.int32), ids)], names=[id_col, "token_ids"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"`{id_col}` {kind}, token_ids array<int>")


_counters: dict[int, UnitEncoder] = {}


def _counter(content: bytes) -> UnitEncoder:
    """The tiktoken library over distinct units: it gives the same ids in less time."""
    if (key := hash(content)) not in _counters:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
        encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

        def encoded(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
            found = list(map(encode, units))
            return np.fromiter(itertools.chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))

        _counters[key] = UnitEncoder(encoded)
    return _counters[key]


def token_counts(df: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_tokens) for every row: how many ids ``encode_texts`` gives; the ids stay in the tasks."""
    ranks = _broadcast(df, ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            counts = _counter(ranks.value).counts(rows.column("text"))
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(counts, pa.int64())], names=[id_col, "n_tokens"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"`{id_col}` {kind}, n_tokens long")


def decode_ids(df: DataFrame, ranks_file: str, ids_col: str = "token_ids") -> DataFrame:
    """``df`` with column ``decoded``: the bytes that the ids stand for (null ids: null)."""
    ranks = _broadcast(df, ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                rows = batch.slice(a, 500)
                token = _encoder(ranks.value)[0].tokens.__getitem__
                text = [None if x is None else b"".join(map(token, x)) for x in rows.column(ids_col).to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(text, pa.binary())],
                                                 names=[*rows.schema.names, "decoded"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return df.mapInArrow(run, f"{kinds}, decoded binary")
