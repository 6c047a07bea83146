"""Mined negatives against a search over all pairs, and odd vectors."""

import numpy as np
from pyspark.sql import functions as F

from blotter.llm import hard_negatives as mining
from blotter.llm.hard_negatives import hard_negatives


def expected(vectors, labels, anchors, positives=5, negatives=5):
    x = np.floor(vectors.astype(float) * 256).astype(np.int64)
    scores, out = x @ x.T, set()
    for a in anchors:
        order = sorted((j for j in range(len(x)) if j != a), key=lambda j: (-scores[a, j], j))
        for p in [j for j in order if labels[j] == labels[a]][:positives]:
            s = scores[a, p]
            hard = [j for j in order if labels[j] != labels[a] and 80 * s <= 100 * scores[a, j] <= 100 * s]
            out |= {(a, p, r + 1, j, s, scores[a, j]) for r, j in enumerate(hard[:negatives])}
    return out


def made_up_vectors(n=1500, size=8):
    """Coarse random vectors, so that many scores tie; a third are one vector."""
    rng = np.random.default_rng(6)
    vectors = rng.integers(-3, 4, (n, size)) / 8
    vectors[::3] = vectors[1]
    return vectors.astype(np.float32), rng.integers(0, 4, n)


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(mining, "ANCHORS", 20)
    monkeypatch.setattr(mining, "ROWS", 100)
    vectors, labels = made_up_vectors()
    rows = [(i, v.tolist(), int(y), "x") for i, (v, y) in enumerate(zip(vectors, labels))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, score string").repartition(6)
    found = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 20 == 0).collect()]
    want = expected(vectors, labels, range(0, len(rows), 20))
    assert len(found) == len(want) > 300 and set(found) == want


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<double>, label string"
    assert hard_negatives(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    nan, inf = float("nan"), float("inf")
    bad = [(i, v, "a") for i, v in enumerate([None, [], [nan, 1.0], [inf, 1.0], [None, 1.0], [5.0]], 10)]
    bad += [(20, [1.0, 0.0], None), (None, [1.0, 0.0], "a")]
    rows = bad + [(1, [1.0, 0.0], "a"), (1, [1.0, 0.0], "a"), (2, [1.0, 0.0], "a"), (3, [1.0, 0.0], "b"), (4, [0.5, 9.0], "b"), (5, [-1.0, 0.0], "b")]
    found = hard_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") == 1).collect()
    assert [tuple(r) for r in found] == [(1, 2, 1, 3, 65536, 65536)]
