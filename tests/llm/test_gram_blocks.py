"""Packed n-gram counts on small invented numbers."""

import tracemalloc

import numpy as np
import pyarrow as pa

from ledgerlens.llm import gram_blocks


def test_numbers_and_pairs_come_back():
    rng = np.random.default_rng(4)
    numbers = np.sort(rng.integers(0, 1 << 63, 1000).astype(np.uint64) * np.uint64(2))
    for x in (numbers, numbers[:1], numbers[:0], np.array([0, 0, 2**64 - 1], np.uint64)):
        assert (gram_blocks.unpacked(gram_blocks.packed(x)) == x).all()
        assert (gram_blocks.unpacked(gram_blocks.packed(x, True), True) == x).all()
    first, second = rng.integers(0, 1 << 32, (2, 1000)).astype(np.uint32)
    keys = gram_blocks.pair_keys(first, second)
    assert (np.stack(gram_blocks.pair_words(keys)) == [first, second]).all()


def test_shards_give_the_counts_of_the_whole_corpus():
    rng = np.random.default_rng(5)
    lines = rng.integers(1, 9, (3, 400)).astype(np.uint32) << 16  # three parts; the last one is not trusted
    grams = [np.stack([line[2:], line[1:-1], line[:-2]]) for line in lines]
    parts = [gram_blocks.PartGrams([(g, np.full(g.shape[1], i < 2))], 40) for i, g in enumerate(grams)]
    table = lambda tables: pa.concat_tables(tables)
    by_shard = lambda rows, step: [rows.filter(pa.array([s == step and n == shard for s, n in zip(rows["step"].to_pylist(), rows["shard"].to_pylist())]))
                                   for shard in range(4)]
    pairs = table([gram_blocks.count_pairs(rows, 4, 40) for rows in by_shard(table([p.asked(i, 4) for i, p in enumerate(parts)]), 1) if len(rows)])
    words = table([gram_blocks.count_words(rows) for rows in by_shard(pairs, 2) if len(rows)])
    trusted = np.concatenate(grams[:2], 1).T.tolist()
    distinct = {tuple(g) for g in trusted}
    for i, (part, own) in enumerate(zip(parts, grams)):
        mine = lambda rows: rows.filter(pa.array([p == i for p in rows["part"].to_pylist()]))
        counts, begun, *_, preceded = gram_blocks.answers(mine(pairs), 3)
        *_, ended = gram_blocks.answers(mine(words), 4)
        for (new, mid, old), gram, first, last, newest, _ in zip(own.T.tolist(), *part.places(*own)):
            assert counts[gram] == trusted.count([new, mid, old])
            assert begun[first] == sum(g[1:] == [mid, old] for g in trusted)
            assert preceded[last] == sum(g[:2] == (new, mid) for g in distinct)
            assert ended[newest] == len({g[1] for g in distinct if g[0] == new})


def test_a_part_holds_few_numbers_for_each_word():
    rng = np.random.default_rng(5)
    words = (rng.zipf(1.3, 400_000) % 80_000 + 1).astype(np.uint32) * np.uint32(2654435761)
    slices = [(np.stack([w[2:], w[1:-1], w[:-2]]), np.full(len(w) - 2, i % 2 == 0)) for i, w in enumerate(np.split(words, 20))]
    tracemalloc.start()
    try:
        gram_blocks.PartGrams(slices, 40)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 40 * len(words)


def test_a_shard_holds_few_numbers_for_each_word():
    rng = np.random.default_rng(5)
    words = (rng.zipf(1.3, 400_000) % 80_000 + 1).astype(np.uint32) * np.uint32(2654435761)
    asked = gram_blocks.PartGrams([(np.stack([words[2:], words[1:-1], words[:-2]]), np.arange(len(words) - 2) % 4 == 0)], 40).asked(0, 1)
    tracemalloc.start()
    try:
        gram_blocks.count_pairs(asked, 1, 40)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 60 * len(words)
