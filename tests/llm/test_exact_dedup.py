"""Exact duplicates against grouping in Python."""

import hashlib
import random
import re
from collections import defaultdict

from blotter.llm.exact_dedup import drop_exact_duplicates, exact_duplicates


def made_up_rows():
    """Invented texts with copies that differ in white space, nulls and blanks."""
    rng = random.Random(1)
    rows = []
    for i in range(600):
        text = rng.choice([None, "", " ", "a b", "A b", "x" * 50_000, *[f"t {n}\n é" for n in range(300)]])
        rows.append((i, text if text is None else text.replace(" ", rng.choice([" ", "  ", "\t\n"])), rng.random()))
    return rows


def test_matches_grouping(spark):
    rows = made_up_rows()
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()].append(i)
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash double").repartition(7)
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == {
        (i, min(ids), len(ids), i == min(ids), sha) for sha, ids in groups.items() for i in ids
    }
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {r for r in rows if r[0] in {min(ids) for ids in groups.values()}}


def test_repeated_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert exact_duplicates(spark.createDataFrame([], schema)).count() == 0
    assert drop_exact_duplicates(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b")], schema)
    rows = exact_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in rows) == [
        (0, 0, 2, False), (0, 0, 2, True), (0, 5, 3, False), (5, 5, 3, False), (5, 5, 3, True)
    ]
    assert sorted(r.doc_id or 0 for r in drop_exact_duplicates(docs).collect()) == [0, 5]
