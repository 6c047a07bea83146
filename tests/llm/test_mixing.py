"""Mixing against targets found by resharing the excess step by step."""

import random

import pytest

from blotter.llm.mixing import mix_sources


def targets(sizes, weights=(5, 2, 1)):
    """Share by weight, cap at three times the size, reshare until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        unit = (total - sum(full.values())) / (sum(weight[s] for s in rest) or 1)
        above = [s for s in rest if weight[s] * unit > 3 * sizes[s]]
        if not above:
            return full | {s: weight[s] * unit for s in rest}
        full |= {s: 3 * sizes[s] for s in above}


def test_targets_and_copies(spark):
    rng = random.Random(2)
    rows = [(i, " w\n" * rng.randint(0, 40), rng.choice(["b", "b", "b", "b", "a", None, "é", f"s{i % 7}"]), 1) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(5)
    found = mix_sources(docs).collect()
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    want = targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        assert r.size == len(rows[r.doc_id][1].split()) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert r.taken == r.copies * r.size <= 3 * r.size
        taken[r.source] += r.taken
    assert len(found) == len(rows)
    assert all(abs(taken[s] - want[s]) <= 60 for s in sizes)
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs.repartition(3)).collect()))


def test_empty_and_odd_rows(spark):
    schema = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    rows = mix_sources(spark.createDataFrame([(1, None, "a"), (None, "", None), (2, None, "a")], schema)).collect()
    assert [r.taken for r in rows] == [0, 0, 0]
    rows = mix_sources(spark.createDataFrame([(1, "x y", None), (1, "x y", None), (None, "z", None)], schema)).collect()
    assert sum(r.taken for r in rows) == 5
