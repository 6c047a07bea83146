"""Repeated passages against a plain walk over all windows."""

import hashlib
import random
import re

from blotter.llm.substring_dedup import _passages, remove_repeats


def expected(rows):
    seen, out = set(), set()
    for i, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        out.add((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    return out


def made_up_documents():
    """Invented texts that share passages, repeat themselves or hold odd runs."""
    rng = random.Random(9)
    fresh = lambda n: [f"é{rng.randrange(10**6)}" for _ in range(n)]
    passages = [fresh(n) for n in (18, 19, 20, 21, 35, 60, 300)] + [["the"] * 90, ["on", "and"] * 40]
    texts = [None, "", "  \n", "word", "the " * 5000]
    for _ in range(120):
        words = []
        for _ in range(rng.randint(1, 5)):
            part = rng.choice(passages)
            at = rng.randrange(len(part))
            words += rng.choice([fresh(rng.randint(1, 40)), part, part[at:], part[:at]])
        texts.append("".join(w + rng.choice([" ", " ", "\n", " \t"]) for w in words))
    rng.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


def test_matches_walk_over_windows(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, path int").repartition(6)
    assert {tuple(r) for r in remove_repeats(docs, texts=True).collect()} == expected(rows)


def test_empty_table_and_odd_ids(spark):
    schema = "doc_id long, text string"
    assert remove_repeats(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(map(str, range(30)))
    rows = remove_repeats(spark.createDataFrame([(None, text), (7, text), (7, text), (7, "b " + text)], schema)).collect()
    assert len(rows) == 4
    assert {r.n_removed for r in rows if r.doc_id is None} == {30}
    assert sorted(r.n_removed for r in rows if r.doc_id == 7) in ([0, 0, 30], [0, 30, 30])


def test_passages_end_where_paths_branch(spark):
    paths = [  # place in document 1, content, number of places, content always behind it
        (4, 40, 3, 50), (5, 50, 3, 60), (6, 60, 3, None),  # one passage
        (7, 70, 5, 80), (8, 80, 6, None),  # 80 is also found without 70
        (10, 100, 2, 120), (12, 120, 2, None),  # not neighbours where they occur first
    ]
    rows = [((1, 0, path), 7, content, n, behind) for path, content, n, behind in paths]
    schema = "first struct<id long, mark long, path int>, anchor long, content long, n long, next long"
    found = _passages(spark.createDataFrame(rows, schema)).select("first.path", "content", "behind").collect()
    assert {tuple(r) for r in found} == {(4, 40, 2), (7, 70, 0), (8, 80, 0), (10, 100, 0), (12, 120, 0)}
