"""Near-duplicate groups against a comparison of all pairs of sets."""

import random
import re

import pytest

from blotter.llm.near_dedup import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    up = {i: i for i in sets}

    def top(i):
        while up[i] != i:
            i = up[i]
        return i

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            x, y = sets[i], sets[j]
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                a, b = sorted((top(i), top(j)))
                up[b] = a
    return {(i, len(sets[i]), top(i), i == top(i)) for i in ids}


def made_up_documents():
    """Invented word sequences: originals, chains of edited copies, odd texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.randint(3, 150))
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    texts += [None, "", " \t\n", "one", "ONE", "one two", "Ünï cödé", "a b c d e", "A  B\tc d E", "x" * 200_000]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_matches_all_pairs(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string").repartition(5)
    assert {tuple(r) for r in near_duplicates(docs).collect()} == expected(rows)


def test_empty_repeated_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b"), (4, "a b")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (3, 3, True), (3, 3, True), (4, 3, False)]


def test_lower_similarity_is_refused(spark):
    with pytest.raises(ValueError):
        near_duplicates(spark.createDataFrame([], "doc_id long, text string"), percent=60)
