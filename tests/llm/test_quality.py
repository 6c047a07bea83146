"""The quality model: held-out accuracy on made-up texts, and odd rows."""

import random

from pyspark.sql import functions as F

from blotter.llm.quality import draw_sample, is_held_out, labelled_texts, score_quality, train


def made_up_texts(n, seed):
    """Invented prose (label 1) and junk such as shouting and repeats (label 0)."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        words = ["".join(rng.choices(["ta", "re", "lo", "in", "es"], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 80))]
        if rng.random() < 0.5:
            rows.append((" ".join(words).capitalize() + ".", 1))
        else:
            junk = rng.choice([lambda w: w.upper() + "!!", lambda w: f"{w} {w} {w}", lambda w: w + " |"])
            rows.append((" ".join(map(junk, words)), 0))
    return rows


def test_held_out_accuracy_and_odd_texts(spark):
    model = train(spark.createDataFrame(made_up_texts(1500, 1) + [(None, 1), ("", 0), ("x", None), ("x", 7)], "text string, label int").repartition(4))
    rows = made_up_texts(500, 2)
    scored = score_quality(spark.createDataFrame(rows, "text string, label int"), model)
    assert scored.where("predicted = label").count() >= 480
    odd = score_quality(spark.createDataFrame([(None, 1), ("", 2), ("a" * 10**6, 3)], "text string, weights int"), model).collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in odd)


def test_copies_are_drawn_once(spark):
    rows = spark.createDataFrame([("same", 1)] * 500 + [(f"text {i}", 0) for i in range(100)], "text string, label int")
    drawn = draw_sample(rows.withColumn("draw", F.xxhash64("text")), 1000).collect()
    assert len(drawn) == 101 and {r.copies for r in drawn if r.text == "same"} == {500}


def test_without_labels_or_with_one(spark):
    docs = spark.createDataFrame([("a b",), (None,)], "text string")
    for rows, want in (([], 0.5), ([("a", 1)], 1.0), ([("a", 0)], 0.0)):
        model = train(spark.createDataFrame(rows, "text string, label int"))
        assert all(abs(r.score - want) < 1e-6 for r in score_quality(docs, model).select(F.col("score")).collect())
    assert score_quality(docs.limit(0), model).count() == 0


def test_texts_meet_their_labels(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(400)] + [(None, "x"), (401, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 1000, 3)] + [(1, None), (None, 1), (401, 1)], "doc_id int, quality int")
    held_out = {r.doc_id for r in docs.where(is_held_out(F.col("doc_id"))).collect()}
    want = [(f"text {i}", i % 2) for i in range(0, 400, 3) if i not in held_out] + [(None, 1)] * (401 not in held_out)
    assert sorted(map(str, (tuple(r) for r in labelled_texts(docs, labels).collect()))) == sorted(map(str, want))
