"""Text quality by naive Bayes support vectors (NB-SVM).

Features say whether an n-gram occurs in a text: runs of 3 bytes, and runs of 1
to 3 word shapes (case, length, marks, and whether the word repeats a recent
one). Each indicator is scaled by the log ratio of its rates in good and bad
texts, counted over all labelled texts, and a linear model with hinge loss is
fitted by dual coordinate descent on a bounded sample of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.exact_dedup import split_repeats
from blotter.llm.words import U64, mix, slices, split_words, word_hashes
from blotter.session import stored

FEATURES = 1 << 16
SAMPLE_ROWS = 12_000
ACCEPT = 0.7


class Model(NamedTuple):
    weights: np.ndarray
    bias: float
    slope: float  # of the logistic curve from margins to scores
    offset: float


def _kinds() -> np.ndarray:
    """Each byte's class: lower case, upper case, digit, mark, other letters."""
    kinds = np.full(256, 3, np.uint8)
    kinds[97:123], kinds[65:91], kinds[48:58], kinds[128:] = 0, 1, 2, 4
    return kinds


def indicators(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted feature numbers present in each text."""
    words = split_words(texts)
    data, first = words.data, words.first
    kinds = _kinds()[data] if len(data) else np.zeros(0, np.uint8)
    counts = np.concatenate([[0], np.cumsum(kinds == 1)])
    marks = np.concatenate([[0], np.cumsum((kinds == 3) | (kinds == 2))])
    size, hashes = words.end - words.start, word_hashes(words, fold_case=True)
    share = lambda sums: np.minimum(3, 4 * (sums[words.end] - sums[words.start]) // np.maximum(size, 1))
    again = np.zeros(len(size), np.int64)
    again[1:] = hashes[1:] == hashes[:-1]
    again[2:] |= 2 * (hashes[2:] == hashes[:-2])
    shape = (((np.minimum(size, 15) // 3) * 4 + share(counts)) * 4 + share(marks)) * 4 + again
    last = kinds[words.end - 1] if len(size) else shape
    shape = (shape * 5 + last).astype(U64) + U64(1)
    number = lambda x, kind: (mix(x + U64(kind << 40)) & U64(FEATURES - 1)).astype(np.int64)
    grams = [number(shape, 1), number(shape[1:] * U64(4099) + shape[:-1], 2), number((shape[2:] * U64(4099) + shape[1:-1]) * U64(4099) + shape[:-2], 3)]
    wide = data.astype(np.uint32)
    letters = number((wide[2:] << 16 | wide[1:-1] << 8 | wide[:-2]).astype(U64), 4)
    for at, to in zip(first[:-1], first[1:]):
        seen = np.zeros(FEATURES, bool)
        if to > at:
            for n, gram in enumerate(grams):
                seen[gram[at : to - n]] = True
            seen[letters[words.start[at] : max(words.start[at], words.end[to - 1] - 2)]] = True
        yield np.flatnonzero(seen)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bad and good texts with each feature, summed by task; the last row is all."""
    counts = np.zeros((2, FEATURES + 1), np.int64)
    for batch in slices(batches, "text"):
        for label, row in zip(batch["label"].to_numpy(), indicators(batch["text"])):
            counts[label, row] += 1
            counts[label, FEATURES] += 1
    at = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, *counts[:, at])], ["feature", "bad", "good"])


def fit_hinge(rows: list[np.ndarray], values: np.ndarray, labels: np.ndarray, copies: np.ndarray, cost: float = 0.01, passes: int = 12) -> np.ndarray:
    """Dual coordinate descent for a linear model with hinge loss.

    Row i holds ``values`` at the positions ``rows[i]``; labels are -1 or 1. It
    stands for ``copies[i]`` equal rows, each with a dual variable up to ``cost``. The last weight is the bias.
    """
    weights, duals = np.zeros(len(values)), np.zeros(len(rows))
    norms = np.array([(values[r] ** 2).sum() for r in rows])
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            r = rows[i]
            slope = labels[i] * (weights[r] @ values[r]) - 1
            dual = min(max(duals[i] - slope / norms[i], 0.0), cost * copies[i])
            if dual != duals[i]:
                weights[r] += (dual - duals[i]) * labels[i] * values[r]
                duals[i] = dual
    return weights


def draw_sample(rows: DataFrame, sample_rows: int) -> DataFrame:
    """About ``sample_rows`` different labelled texts, each with its number of ``copies``."""
    parts, total = 1 << 20, rows.select("draw", "label").distinct().count()
    share = int(parts * min(1.0, sample_rows / total))
    drawn = rows.where(F.pmod("draw", F.lit(parts)) < share) if share else rows.limit(sample_rows)
    return drawn.groupBy("draw", "label").agg(F.first("text").alias("text"), F.count("*").alias("copies"))


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on ``text`` and ``label`` (0 or 1; rows with another label are left out).

    N-gram rates come from all rows. The hinge loss is fitted, in one task, on
    at most about ``sample_rows`` different texts drawn by their hash, weighted by
    their number of copies. With no
    rows, or only one label, all weights are zero and the share of good rows
    decides.
    """
    rows = labelled.where("label in (0, 1)").select("text", F.col("label").cast("int").alias("label"), F.xxhash64("text").alias("draw"))
    counts = rows.select("text", "label").mapInArrow(_count, "feature long, bad long, good long")
    counts = counts.groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()  # FEATURES + 1 rows at most
    in_bad, in_good = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    in_bad[counts["feature"]], in_good[counts["feature"]] = counts["bad"], counts["good"]
    bad, good = in_bad[-1], in_good[-1]
    if not good or not bad:
        return Model(np.zeros(FEATURES), 0.0, 1.0, 20.0 if good else -20.0 if bad else 0.0)
    values = np.log((in_good + 1) / (good + 2)) - np.log((in_bad + 1) / (bad + 2))
    values[-1] = 10.0  # for the bias, which so is hardly held back

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = [
            (d, y, n, np.append(f, FEATURES)) for b in slices(batches, "text")
            for d, y, n, f in zip(b["draw"].to_pylist(), b["label"].to_pylist(), b["copies"].to_pylist(), indicators(b["text"]))
        ]
        sample.sort(key=lambda x: x[:2])
        own, label = [f for *_, f in sample], np.array([2 * y - 1 for _, y, *_ in sample])
        copies = np.array([n for _, _, n, _ in sample])
        learnt = np.arange(len(own)) % 5 > 0  # the others calibrate scores
        weights = fit_hinge([f for f, use in zip(own, learnt) if use], values, label[learnt], copies[learnt])
        margin = np.array([weights[f] @ values[f] for f, use in zip(own, learnt) if not use])
        slope, offset = calibrate(margin, label[~learnt] > 0, copies[~learnt])
        yield pa.RecordBatch.from_pydict({"weights": pa.array([weights * values], pa.list_(pa.float64())), "slope": [slope], "offset": [offset]})

    weights, slope, offset = draw_sample(rows, sample_rows).repartition(1).mapInArrow(fit, "weights array<double>, slope double, offset double").first()
    return Model(np.array(weights[:-1]), weights[-1], slope, offset)


def calibrate(margin: np.ndarray, good: np.ndarray, copies: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that best fits the margins."""
    slope, offset, target = 1.0, 0.0, (good + 0.0) * 0.98 + 0.01
    for _ in range(50):  # Newton's method with a small ridge
        p = 1 / (1 + np.exp(-np.clip(slope * margin + offset, -30, 30)))
        error, spread = copies * (p - target), copies * (p * (1 - p) + 1e-6)
        gradient = np.array([(error * margin).sum() + 1e-3 * slope, error.sum() + 1e-3 * offset])
        mixed = (spread * margin).sum()
        curve = np.array([[(spread * margin**2).sum() + 1e-3, mixed], [mixed, spread.sum() + 1e-3]])
        step = np.linalg.solve(curve, gradient)
        slope, offset = slope - np.clip(step[0], -5, 5), offset - np.clip(step[1], -5, 5)
    return float(slope), float(offset)


def score_quality(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` to every row.

    Whole texts are read. Null and empty texts have no n-grams and get the
    model's base score. ``predicted`` is 1 from a score of 0.7 up.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], ["text"])
        margin = [model.bias + model.weights[f].sum() for part in slices(iter([batch]), "text") for f in indicators(part["text"])]
        return pd.Series(1 / (1 + np.exp(-np.clip(model.slope * np.array(margin) + model.offset, -30, 30))))

    return docs.withColumn("score", score(F.col(text_column))).withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: crc32 of its id leaves 2 by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``label`` of the documents with a label that may be learnt.

    A filter of the ids found in both tables passes over the other texts, so only
    labelled ones are shuffled. They are stored, as training reads them several times.
    """
    learnt, hashed = ~is_held_out(F.col("doc_id")), F.xxhash64(F.col("doc_id").cast("string")).alias("hash")
    known = labels.where(learnt).select("doc_id", F.col("quality").alias("label")).where("label is not null").distinct()
    texts = docs.where(learnt).select("doc_id", "text", hashed)
    both = stored(texts.select("hash").unionAll(known.select(hashed)), "labelled-ids")
    likely = split_repeats(texts, both, both.count()).where("may_repeat")
    return stored(likely.join(known, "doc_id").select("text", "label"), "labelled-texts")
