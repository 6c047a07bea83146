"""Whitened vectors against a plain calculation, and odd vectors."""

import numpy as np

from blotter.llm.whitening import deviations, whiten


def made_up_vectors():
    """Random vectors far from the origin; a third of them are one vector."""
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((600, 6)) @ rng.standard_normal((6, 6)) + 1000
    vectors[::3] = vectors[0]
    return vectors.astype(np.float32)


def check(found, x, weights, components):
    n, sums = weights.sum(), weights @ x
    centred = x - sums / n
    spread = (centred * weights[:, None]).T @ centred / n
    values, axes = np.linalg.eigh(spread)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    want = centred @ axes / np.sqrt(values)
    got = np.array([found[i].whitened for i in range(len(x))])
    assert np.allclose(got, want * np.sign((got * want).sum(0)), atol=1e-9)
    exact = [sum((int(n) * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    assert [int(found[i].deviation) for i in range(len(x))] == exact
    assert all(r.n == n and r.identity_error < 1e-9 and np.allclose(r.explained, values / np.trace(spread)) for r in found.values())


def test_equals_plain_whitening(spark):
    vectors = made_up_vectors()
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").repartition(4)
    x = np.floor(vectors.astype(float) * 64).astype(np.int64)
    check({r.vec_id: r for r in whiten(docs, components=4).collect()}, x, np.ones(len(x), np.int64), 4)
    _, first = np.unique(x, axis=0, return_index=True)
    once = np.isin(np.arange(len(x)), first).astype(np.int64)
    check({r.vec_id: r for r in whiten(docs, weigh_copies=False).collect()}, x, once, 6)


def test_exact_beyond_64_bits():
    x = np.array([[2**40, 0], [0, 5]])
    n = 10**9
    sums = x.sum(0) * (n // 2)
    assert deviations(x, sums, n) == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    nan, inf = float("nan"), float("inf")
    bad = [(i, v) for i, v in enumerate([None, [], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0]])]
    same = whiten(spark.createDataFrame([*bad, (7, [1.0, 2.0]), (7, [1.0, 2.0]), (None, [1.0, 2.0])], schema)).collect()
    assert sorted((r.vec_id or 0, r.n, int(r.deviation), r.whitened) for r in same) == [(0, 3, 0, []), (7, 3, 0, []), (7, 3, 0, [])]
    flat = whiten(spark.createDataFrame([(1, [0.0, 1.0]), (2, [4.0, 1.0])], schema)).collect()
    assert sorted(abs(r.whitened[0]) for r in flat) == [1.0, 1.0] and {len(r.whitened) for r in flat} == {1}
