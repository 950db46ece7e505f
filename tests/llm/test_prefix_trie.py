"""The trie of shared first turns against a brute-force version."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from ledgerlens.llm import prefix_trie as trie

TURNS = "conv_id long, turn int, role string, text string, place int, key_a string"


def brute_force(rows, more=()):
    held = {c: [] for c in more}
    for conv, turn, role, text in rows:
        if conv is not None:
            held.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(int)
    for conv, turns in held.items():
        path = tuple(t[2:] for t in sorted(turns))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
        ends[path].append(conv)
    leaves, saved = defaultdict(int), defaultdict(int)
    for path in members:
        children[path[:-1]] += bool(path)
    for path, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += children[path] == 0
            saved[path[:depth]] += (len(convs) - 1) * words
    digest = lambda path: hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p], digest(p)) for p, m in members.items()}


def result(spark, rows, more=None):
    turns = spark.createDataFrame([(*r, 0, "") for r in rows], TURNS).repartition(3)
    ids = None if more is None else spark.createDataFrame([(c,) for c in more], "conv_id long")
    got = [tuple(r) for r in trie.prefix_trie(turns, ids).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_random_conversations(spark):
    """Made-up turns from a few short texts, so that many conversations begin alike."""
    rng = random.Random(4)
    rows = [(c, t, rng.choice("ua"), rng.choice(["x y", "x", "z   z\n"])) for c in range(150) for t in range(rng.choice([1, 2, 3, 9]))]
    assert result(spark, rows) == brute_force(rows)


@pytest.mark.parametrize("length", [7, 8, 9, 16, 17, 60])
def test_long_conversations_go_on_in_further_rows(spark, length):
    rows = [(c, t, "user", "same words") for c in range(9) for t in range(length - (c % 3))]
    rows += [(20, t, "user", "same words" if t != 8 else "other") for t in range(length)]
    assert result(spark, rows) == brute_force(rows)


def test_odd_rows(spark):
    rows = [(1, None, "user", "b"), (1, 1, None, None), (1, 1, None, "tie"), (1, 1, None, "tie"), (2, 0, "user", "b"), (2, 1, "", ""),
            (None, 0, "user", "b"), (-3, 2, "user", "b")]
    assert result(spark, rows, [7, 1, None, 7]) == brute_force(rows, [7])
    assert result(spark, []) == set()


def test_ids_of_one_node_in_several_pieces(spark, monkeypatch):
    monkeypatch.setattr(trie, "PIECE", 50)
    rows = [(c, 0, "user", "hello") for c in range(400)]
    assert result(spark, rows) == brute_force(rows)
