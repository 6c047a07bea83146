"""Repeated lines against a comparison of all pairs of lines."""

import random

from pyspark.sql import functions as F

from blotter.llm.line_dedup import repeated_lines, within_one_edit, without_lines


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def expected(rows):
    seen, out = [], {}
    for i, text in sorted(rows):
        lines, removed = (text or "").split("\n") if text is not None else [], []
        for n, line in enumerate(lines):
            words = line.split()
            if words and any(words == s or min(len(words), len(s)) >= 8 and abs(len(words) - len(s)) < 2 and edits(words, s) <= 1 for s in seen):
                removed.append(n)
            seen.append(words)
        out[i] = (len(lines), len(removed), removed)
    return out


def made_up_documents():
    """Invented lines, many of them copies with up to two words changed."""
    rng = random.Random(7)
    word = lambda: f"ü{rng.randrange(200)}"
    pool = [[word() for _ in range(rng.randint(1, 24))] for _ in range(60)]
    texts = [None, "", "\n\n", " "]
    for _ in range(90):
        lines = []
        for _ in range(rng.randint(1, 6)):
            line = list(rng.choice(pool))
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(line))
                line[at : at + rng.randint(0, 1)] = [word() for _ in range(rng.randint(0, 1))]
                line = line or [word()]
            lines.append(rng.choice([" ", "  "]).join(line))
        texts.append("\n".join(lines))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_matches_all_pairs(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, line int").repartition(5)
    assert {r.doc_id: (r.n_lines, r.n_removed, r.removed) for r in repeated_lines(docs).collect()} == expected(rows)


def test_one_edit():
    rng = random.Random(1)
    for _ in range(3000):
        a, b = ([rng.choice("ab") for _ in range(rng.randint(0, 5))] for _ in range(2))
        assert within_one_edit(a, b) == (edits(a, b) <= 1)


def test_text_without_lines_and_odd_ids(spark):
    schema = "doc_id long, text string"
    assert repeated_lines(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(1, "a\nb\na"), (None, "b\nc")], schema)
    removed = {r.doc_id: r.removed for r in repeated_lines(docs).collect()}
    assert removed == {1: [2], None: [0]}
    text = spark.createDataFrame([("a\nb\na", [2])], "text string, removed array<int>").select(without_lines(F.col("text"), F.col("removed"))).first()[0]
    assert text == "a\nb"
