"""Counts of word 3-grams in sorted, packed blocks of hashes, for a corpus of any size.

A corpus has nearly as many distinct 3-grams as words, so a row for each would outgrow the texts.
Here a part file of the corpus and a shard of the hash space exchange one row, which holds all that
the part has in the shard's range: sorted numbers are stored as differences, byte plane by byte
plane, and compressed. Three steps give each part what Kneser-Ney smoothing asks of its n-grams:

1. ``PartGrams.asked``: a part lists its word pairs, the words that follow each, how often trusted
   text holds these 3-grams, and which words come before the pairs that end them;
2. ``count_pairs``: a shard adds up what all parts hold of its pairs, answers the parts, and passes
   on what it learned about single words;
3. ``count_words``: shards of words do the same for these.

A word is known by a 32-bit hash (zero before a text's start), of which 24 bits tell the words beside
a pair apart. A pair's hash is as long as the corpus requires (``hash_bits``).
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

ODD = 0x9E3779B97F4A7C15
_MIX, _UNMIX, _HALF = np.uint64(ODD), np.uint64(pow(ODD, -1, 1 << 64)), np.uint64(32)
#: Bits that tell apart the words beside a pair.
BESIDE, LOW, ONE = np.uint64(24), np.uint64((1 << 24) - 1), np.uint64(1)
#: A row between a part and a shard. ``step`` says who reads it: 1 and 2 are shards, 3 and 4 the part.
MESSAGE = "step int, shard int, part int, blocks array<binary>, tally array<long>"
_ROW = pa.schema([("step", pa.int32()), ("shard", pa.int32()), ("part", pa.int32()), ("blocks", pa.list_(pa.binary())), ("tally", pa.list_(pa.int64()))])


def hash_bits(words: int) -> int:
    """Bits of a pair's hash, so that among so many words hardly any unknown pair looks like a known one."""
    return min(64, max(40, words.bit_length() + 8))


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit number for each pair of words, evenly spread; ``pair_words`` turns it back."""
    keys = (first.astype(np.uint64) << _HALF | second) * _MIX
    return (keys ^ keys >> _HALF) * _MIX


def pair_words(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = keys * _UNMIX
    keys = (keys ^ keys >> _HALF) * _UNMIX
    return (keys >> _HALF).astype(np.uint32), keys.astype(np.uint32)


def packed(numbers: np.ndarray, rising: bool = False) -> bytes:
    """Whole numbers from zero on, compressed; ``rising`` ones by their differences."""
    numbers = numbers.astype(np.uint64)
    if rising:
        numbers = np.diff(numbers, prepend=np.uint64(0))
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes())


def unpacked(block: bytes, rising: bool = False) -> np.ndarray:
    numbers = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(8, -1).T.copy().view(np.uint64)[:, 0]
    return np.cumsum(numbers, dtype=np.uint64) if rising else numbers


def _small(numbers: np.ndarray) -> np.ndarray:
    """The same numbers in as few bytes as the largest needs."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def _messages(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(_ROW), _ROW)], schema=_ROW)


def _blocks(rows: pa.Table, rising: tuple[int, ...]) -> list[list[np.ndarray]]:
    """The numbers of every row; those at the places ``rising`` are stored as differences."""
    return [[unpacked(b, True) if i in rising else _small(unpacked(b)) for i, b in enumerate(blocks)] for blocks in rows["blocks"].to_pylist()]


def _limits(shards: int) -> np.ndarray:
    """Where the hash ranges of all shards but the first begin."""
    return np.array([(s << 64) // shards for s in range(1, shards)], np.uint64)


def _cuts(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.searchsorted(values, limits), [len(values)]])


def _joined(arrays: Iterable[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *arrays])


def _distinct(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """All different numbers, in order."""
    numbers = _joined(arrays)
    numbers.sort()
    return numbers[np.concatenate([[True], numbers[1:] != numbers[:-1]])[:len(numbers)]]


def _in_order(keys: np.ndarray) -> np.ndarray:
    """The places of evenly spread 64-bit numbers, nearly by size. Searches in this order end close to each
    other, which is many times faster than jumping about in a long list."""
    low = np.uint64(len(keys).bit_length())
    return (np.sort(keys >> low << low | np.arange(len(keys), dtype=np.uint64)) & ((ONE << low) - ONE)).view(np.int64)


def _search(known: np.ndarray, asked: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """``np.searchsorted`` for numbers that are in order once their ``keys`` are."""
    places, order = np.empty(len(asked), np.int64), _in_order(keys)
    places[order] = np.searchsorted(known, asked[order])
    return places


def _together(keys: np.ndarray, *beside: np.ndarray) -> list[np.ndarray]:
    """The keys and what stands beside them, nearly by size of the key."""
    order = _in_order(keys)
    return [x[order] for x in (keys, *beside)]


def _within(pairs: np.ndarray, keys: np.ndarray, shift: np.uint64) -> np.ndarray:
    """Whole pair keys by the place that their upper bits have in ``pairs``: shorter than the keys. ``_whole`` turns it back."""
    return np.searchsorted(pairs, keys >> shift).astype(np.uint64) << shift | keys & ((ONE << shift) - ONE)


def _whole(pairs: np.ndarray, places: np.ndarray, shift: np.uint64) -> np.ndarray:
    return pairs[(places >> shift).astype(np.int64)] << shift | places & ((ONE << shift) - ONE)


def _beside(known: np.ndarray, pairs: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One number for a pair, by its place among the known ones, and a word beside it."""
    return np.searchsorted(known, pairs).astype(np.uint64) << BESIDE | words >> np.uint32(8)


def _sizes_of(places: np.ndarray, n: np.ndarray, size: int) -> np.ndarray:
    """For each place: the sum of its ``n``, and how many of these are one, two, and more."""
    return np.stack([_small(np.bincount(places, n, size).astype(np.int64)), *(_small(np.bincount(places[which], minlength=size)) for which in (n == 1, n == 2, n > 2))])


def _tally(n: np.ndarray) -> list[int]:
    """How many counts are one, two, three and four."""
    return [int((n == i).sum()) for i in range(1, 5)]


def _told(values: np.ndarray, known: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """The ``values`` (last axis) of those asked for, zero where they aren't known."""
    if not len(known):
        return np.zeros((*values.shape[:-1], len(asked)), np.int64)
    at = np.searchsorted(known, asked).clip(max=len(known) - 1)
    return np.where(known[at] == asked, values[..., at], 0)


class PartGrams:
    """The distinct n-grams of one part of the corpus.

    ``slices`` has the 3-gram that ends at each word, newest word first, and which of them count as
    trusted text. Pairs are worked out anew for each slice rather than kept: eight bytes for each word
    of the part would be the most that a task holds."""

    def __init__(self, slices: list[tuple[np.ndarray, np.ndarray]], bits: int):
        self.shift = np.uint64(64 - bits)
        first = lambda grams: pair_keys(grams[2], grams[1])
        last = lambda grams: pair_keys(grams[1], grams[0])
        self.pairs = _distinct(_distinct([first(grams) >> self.shift, last(grams) >> self.shift]) for grams, _ in slices)
        self.words = _distinct([np.zeros(1, np.uint64), *(_distinct([grams[0]]) for grams, _ in slices)]).astype(np.uint32)
        self.ends = _distinct(_distinct([last(grams[:, trusted])]) for grams, trusted in slices)
        before = _distinct(_beside(self.ends, *_together(last(grams[:, trusted]), grams[2, trusted])) for grams, trusted in slices)
        self.ends, self.before = self.ends[(before >> BESIDE).astype(np.int64)], (before & LOW).astype(np.uint32)
        del before
        # A range of pairs at a time, so that only an eighth of all words is listed at once.
        ranges = [(first(grams) >> np.uint64(61)).astype(np.uint8) for grams, _ in slices]
        found = [self._grams_of([(grams[:, at], trusted[at]) for (grams, trusted), own in zip(slices, ranges) for at in [np.flatnonzero(own == i)]])
                 for i in range(8)]
        self.grams, self.held = (np.concatenate(x) for x in zip(*found))

    def _grams_of(self, slices: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """The distinct 3-grams in order, and how often trusted text has each."""
        numbers = []
        for (newest, middle, oldest), trusted in slices:
            pairs, newest, trusted = _together(pair_keys(oldest, middle), newest, trusted)
            numbers.append(_beside(self.pairs, pairs >> self.shift, newest) << ONE | trusted)  # the lowest bit tells whether it is trusted
        grams = _joined(numbers)
        grams.sort()
        starts = np.flatnonzero(np.concatenate([[True], grams[1:] ^ grams[:-1] > ONE])[:len(grams)])
        held = np.add.reduceat((grams & ONE).astype(np.uint32), starts) if len(starts) else np.zeros(0, np.uint32)
        return grams[starts] >> ONE, held

    def asked(self, part: int, shards: int) -> pa.Table:
        """What each shard is told and asked."""
        limits = _limits(shards) >> self.shift
        pairs, ends, words = _cuts(self.pairs, limits), _cuts(self.ends, limits << self.shift), _cuts(self.words, (_limits(shards) >> _HALF).astype(np.uint32))
        sizes = np.bincount((self.grams >> BESIDE).astype(np.int64), minlength=len(self.pairs))
        grams = np.concatenate([[0], np.cumsum(sizes)])[pairs]
        rows = []
        for s in range(shards):
            p, g, e, w = (slice(c[s], c[s + 1]) for c in (pairs, grams, ends, words))
            if p.start < p.stop or w.start < w.stop:
                rows.append((1, s, part, [packed(self.pairs[p], True), packed(sizes[p]), packed(self.grams[g] & LOW), packed(self.held[g]),
                                          packed(_within(self.pairs[p], self.ends[e], self.shift), True), packed(self.before[e]), packed(self.words[w], True)], None))
        return _messages(rows)

    def places(self, newest: np.ndarray, middle: np.ndarray, oldest: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where each 3-gram, its first pair, its last pair, its newest and its middle word stand."""
        begun, ended = pair_keys(oldest, middle), pair_keys(middle, newest)
        first = _search(self.pairs, begun >> self.shift, begun)
        return (_search(self.grams, first.astype(np.uint64) << BESIDE | newest >> np.uint32(8), begun), first,
                _search(self.pairs, ended >> self.shift, ended),
                *(_search(self.words, words, words.astype(np.uint64) << _HALF) for words in (newest, middle)))


def count_pairs(rows: pa.Table, shards: int, bits: int) -> pa.Table:
    """Answers to the parts that ask one shard: how often trusted text has each 3-gram; for each pair, how
    many 3-grams it begins (in all, and with a count of one, two, and more) and how many different words precede it."""
    shard, parts, blocks = rows["shard"][0].as_py(), rows["part"].to_pylist(), _blocks(rows, (0, 4, 6))
    for b in blocks:
        b[4] = _whole(b[0], b[4], np.uint64(64 - bits))
    pairs = _distinct(b[0] for b in blocks)
    grams = [np.repeat(np.searchsorted(pairs, b[0]).astype(np.uint64), b[1].astype(np.int64)) << BESIDE | b[2] for b in blocks]
    held = [(g[b[3] > 0], b[3][b[3] > 0]) for g, b in zip(grams, blocks)]
    for b in blocks:
        b[1:4] = [None] * 3  # not needed any more
    known = _distinct(g for g, _ in held)
    n = np.zeros(len(known), np.int64)
    for gram, times in held:
        n[np.searchsorted(known, gram)] += times.astype(np.int64)
    begun = _sizes_of((known >> BESIDE).astype(np.int64), n, len(pairs))
    ends = _distinct(b[4] for b in blocks)
    before = _distinct(np.searchsorted(ends, b[4]).astype(np.uint64) << BESIDE | b[5] for b in blocks)
    preceded = np.bincount((before >> BESIDE).astype(np.int64), minlength=len(ends))
    ended = np.bincount(np.searchsorted(pairs, ends >> np.uint64(64 - bits)), preceded, len(pairs)).astype(np.int64)
    del held, before
    out = [(0, shard, None, None, _tally(n) + _tally(preceded))]
    for part, gram, b in zip(parts, grams, blocks):
        at = np.searchsorted(pairs, b[0])
        out.append((3, shard, part, [packed(x) for x in (_told(n, known, gram), *begun[:, at], ended[at])], None))
        if len(b[6]):
            out.append((2, shard, part, [packed(b[6], True)], None))
    first, second = pair_words(ends)
    words, place = np.unique(np.concatenate([first, second]), return_inverse=True)
    stats = [*_sizes_of(place[:len(first)], preceded, len(words)), np.bincount(place[len(first):], minlength=len(words))]
    cuts = _cuts(words, (_limits(shards) >> _HALF).astype(np.uint32))
    out += [(2, s, None, [packed(words[a:b], True), *(packed(x[a:b]) for x in stats)], None) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    return _messages(out)


def count_words(rows: pa.Table) -> pa.Table:
    """Answers about single words: the same sums over the pairs that each begins, and how many it ends."""
    shard, parts, blocks = rows["shard"][0].as_py(), rows["part"].to_pylist(), _blocks(rows, (0,))
    learned = [b for part, b in zip(parts, blocks) if part is None]
    words, place = np.unique(_joined(b[0] for b in learned), return_inverse=True)
    stats = np.stack([np.bincount(place, _joined(b[i] for b in learned), len(words)) for i in range(1, 6)]).astype(np.int64)
    ended = stats[4]
    out = [(0, shard, None, None, [*_tally(ended), int((ended > 2).sum()), int(ended.sum()), int((ended > 0).sum())])]
    return _messages(out + [(4, shard, part, [packed(x) for x in _told(stats, words, b[0])], None) for part, b in zip(parts, blocks) if part is not None])


def answers(rows: pa.Table, step: int) -> list[np.ndarray]:
    """All that a part was told in one step, in the order in which it asked."""
    found = rows.filter(pc.equal(rows["step"], step)).sort_by("shard")["blocks"].to_pylist()
    return [_small(_joined(unpacked(b) for b in blocks)) for blocks in zip(*found)]
