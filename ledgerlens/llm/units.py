"""Cut texts into units that a tokeniser encodes independently of each other.

There are far fewer distinct units than units. Those of a slice of text are numbered, only the ones
that are not in the table yet are encoded, and whole texts are put together from the table by
position. The table lives in a worker process and starts afresh once it is full, so its size is
bounded whatever the corpus holds.

The GPT-2 split pattern always starts a new piece at a space that precedes a non-space character.
A text cut before such spaces has the same pieces as the whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
#: First bytes of characters that are no white space: ASCII above the space, and longer ones except
#: for those that begin like a space of U+0085, U+00A0, U+1680, U+2000 and following, or U+3000.
NO_SPACE = np.array([SPACE < b < 127 or b >= 0xC3 and b not in (0xE1, 0xE2, 0xE3) for b in range(256)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the place of each text's start and of the end. Null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The texts between neighbouring ``bounds`` of ``data``."""
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])


def spaced_units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The units of all texts, cut before a space that a character other than white space follows,
    and how many each text has."""
    data, offsets = text_bytes(texts)
    begins = np.zeros(len(data) + 1, bool)
    begins[:-2] = (data[:-1] == SPACE) & NO_SPACE[data[1:]]
    begins[offsets[1:] - 1] = False  # what follows a text's last character is another text
    begins[offsets[:-1]] = True
    places = np.flatnonzero(begins[:-1])
    return strings(data, np.append(places, len(data))), np.diff(np.searchsorted(places, offsets))


class UnitEncoder:
    """Encodes texts by their distinct units.

    ``encode`` turns distinct units into all their ids in a row and the number of ids of each. About
    ``most`` units, eight ids and forty characters a unit are remembered."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 cut: Callable[[pa.Array], tuple[pa.Array, np.ndarray]] = spaced_units, most: int = 600_000):
        self._encode, self._cut, self._most = encode, cut, most
        self._clear()

    def _clear(self) -> None:
        self._rows: dict[str, int] = {}
        self._ids, self._ends, self._characters = np.zeros(0, np.int32), np.zeros(1, np.int64), 0

    def _units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The row of the table for each unit, and the units of each text."""
        units, counts = self._cut(texts)
        coded = units.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self._rows) + len(distinct) > self._most or max(len(self._ids) / 8, self._characters / 40) > self._most:
            self._clear()
        known, row = len(self._rows), self._rows.setdefault
        rows = np.fromiter((row(u, len(self._rows)) for u in distinct), np.int64, len(distinct))
        if new := [distinct[i] for i in np.flatnonzero(rows >= known)]:
            try:
                ids, sizes = self._encode(new)
            except BaseException:
                self._clear()  # later tasks of this process must not find rows without ids
                raise
            self._ids = np.concatenate([self._ids, ids])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes)])
            self._characters += sum(map(len, new))
        return rows[coded.indices.to_numpy()], counts

    def counts(self, texts: pa.Array) -> np.ndarray:
        """How many ids each text has."""
        rows, counts = self._units(texts)
        ends = np.concatenate([[0], np.cumsum(self._ends[rows + 1] - self._ends[rows])])
        return np.diff(ends[np.concatenate([[0], np.cumsum(counts)])])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the place of each text's first id and of the end."""
        rows, counts = self._units(texts)
        begins, sizes = self._ends[rows], self._ends[rows + 1] - self._ends[rows]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], sizes)]
        return ids, ends[np.concatenate([[0], np.cumsum(counts)])]


def joined(coded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Units' ids as little-endian 32-bit integers, as ``UnitEncoder`` takes them."""
    return np.frombuffer(b"".join(coded), "<i4"), np.fromiter(map(len, coded), np.int64, len(coded)) // 4


def text_slices(batches: Iterator[pa.RecordBatch], text: str, most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices of about ``most`` bytes of text, one row at least."""
    for batch in batches:
        start, held = 0, 0
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_pylist()
        for i, size in enumerate(sizes):
            if held and held + size > most:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)
