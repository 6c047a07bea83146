"""Vector links against a comparison of all pairs."""

import numpy as np

from blotter.llm import embedding_dedup
from blotter.llm.embedding_dedup import vector_duplicates


def made_up_vectors(n=3000, size=32):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((n, size))
    for i in range(0, n, 3):  # copies, scaled copies and near copies of earlier vectors
        base[i] = base[rng.integers(0, i + 1)] * rng.choice([1, 1, 2]) + rng.standard_normal(size) * rng.choice([0, 0.02, 0.12])
    return base.astype(np.float32), rng.integers(0, 2, n)


def check(spark, vectors, labels, least_recall=0.98):
    rows = [(i, v.tolist(), int(y), 1) for i, (v, y) in enumerate(zip(vectors, labels))]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, n int").repartition(4)
    found = {r.vec_id: r for r in vector_duplicates(docs).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None])
    np.fill_diagonal(linked, False)
    got = np.array([found[i].n_links for i in range(len(rows))])
    assert (got <= linked.sum(1)).all() and got.sum() >= least_recall * linked.sum(), got.sum() / linked.sum()
    assert all(found[i].kept == (found[i].component_id == i) and found[i].component_id <= i for i in found)


def test_recall_of_links(spark):
    check(spark, *made_up_vectors())


def test_recall_with_fitted_cells(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 400)
    check(spark, *made_up_vectors())


def large_group(n=5000, size=64):
    """Unequal vectors around one direction; nearly all of their pairs link."""
    rng = np.random.default_rng(7)
    return (rng.standard_normal(size) + 0.09 * rng.standard_normal((n, size))).astype(np.float32), np.zeros(n, int)


def test_every_link_of_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 1500)
    check(spark, *large_group(), least_recall=1)


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert vector_duplicates(spark.createDataFrame([], schema)).count() == 0
    nan, inf = float("nan"), float("inf")
    bad = [None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0]]
    rows = [(i, v, 1) for i, v in enumerate(bad)] + [(10, [1.0, 0.0], None), (11, [1.0, 0.0], None), (None, [1.0, 0.0], 1), (20, [1.0, 0.0], 1), (21, [2.0, 0.0], 1), (22, [1.0, 0.0], 1), (23, [1.0], 1)]
    found = {r.vec_id: tuple(r)[1:] for r in vector_duplicates(spark.createDataFrame(rows, schema)).collect()}
    assert all(found[i] == (0, i, True) for i in [0, 1, 2, 3, 4, 5, 10, 11, 23])
    assert found[20] == (2, 20, True) and found[21] == (2, 20, False) and found[22] == (2, 20, False)
    assert found[None] == (0, None, True)
