"""Whitened vectors against a plain eigendecomposition of the exact covariance."""

import numpy as np
import pytest

from ledgerlens.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<double>, n int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], VECTORS).repartition(3)


def expected(vectors, k, scale):
    x = np.floor(np.array(vectors) * scale).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - fit.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    return n, ((n * x - sums) ** 2).sum(1), (x - sums / n) @ axes[:, :k] / np.sqrt(values[:k]), values[:k] / values.sum()


@pytest.mark.parametrize("width,k", [(40, 6), (12, 12), (5, 16)])
def test_matches_a_plain_decomposition(spark, width, k):
    rng = np.random.default_rng(width)
    vectors = (rng.standard_normal((300, width)) @ rng.standard_normal((width, width))).round(3).tolist()
    vectors += [vectors[0]] * 150  # repeats count once
    got = sorted(whiten(table(spark, vectors), k, scale=50, shift=7).collect(), key=lambda r: (r.vec_id, r.component))
    k = min(k, width)
    n, deviation, white, explained = expected(vectors, k, 50)
    assert len(got) == len(vectors) * k and {r.n for r in got} == {n}
    assert [int(r.deviation) for r in got[::k]] == deviation.tolist()
    found = np.array([r.whitened for r in got]).reshape(-1, k)
    assert np.abs(found * np.sign((found * white).sum(0)) - white).max() < 1e-8
    assert np.allclose([r.explained for r in got[:k]], explained, rtol=1e-10)
    assert got[0].identity_error < 1e-10


def test_equal_deviations_are_all_found(spark):
    corners = [[s * float(i == j) for j in range(6)] for i in range(6) for s in (8, -8)]
    got = whiten(table(spark, corners), 4).collect()
    assert {r.component for r in got} == {1, 2, 3, 4}
    assert all(abs(r.explained - 1 / 6) < 1e-12 and r.identity_error < 1e-12 for r in got)


def test_odd_vectors(spark):
    good = [[1.0, 2.0], [3.0, 1.0], [0.0, 0.0], [1.0, 2.0]]
    odd = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0]]
    assert {r.vec_id for r in whiten(table(spark, good + odd)).collect()} == {0, 1, 2, 3}
    for few in ([], odd[:5], good[:1], [good[0]] * 3):
        assert whiten(table(spark, few)).collect() == []


def test_variance_in_few_directions(spark):
    line = [[float(i), 2.0 * i, 5.0] for i in range(30)]
    assert {r.component for r in whiten(table(spark, line), scale=1).collect()} == {1}


def test_very_large_entries_stay_exact(spark):
    vectors = [[1e12, 1.0], [-1e12, 2.0], [3.0, 5e11]]
    n, x = 3, [[int(c * 64) for c in v] for v in vectors]
    sums = [sum(c) for c in zip(*x)]
    deviation = [sum((n * c - s) ** 2 for c, s in zip(v, sums)) for v in x]
    assert {r.vec_id: int(r.deviation) for r in whiten(table(spark, vectors)).collect()} == dict(enumerate(deviation))
