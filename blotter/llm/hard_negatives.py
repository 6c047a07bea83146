"""Hard negatives for contrastive training, by a secondary sort of pair scores.

An anchor's positives are the rows of its own label most like it. Its hard
negatives are rows of other labels that score almost as high as a positive.

Blocks of anchors meet blocks of all rows, and each pair of blocks keeps only
scores that can still matter: the best positives first, then the best negatives
in the window below each positive. These scores are shuffled by anchor and sorted
inside each partition by falling score, so one pass over the stream opens a
window at each positive and fills it with the negatives that follow. No anchor's
scores are ever gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.ranking import top_n_per_group
from blotter.session import stored

STEPS = 256
ANCHORS, ROWS = 1024, 4096  # in a block
_PAIR = "anchor long, score long, is_negative boolean, other long"


def _blocks(rows: DataFrame, most: int, name: str) -> DataFrame:
    """Rows packed into matrices: one output row holds up to ``most`` vectors of one length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size)).sort_by("id")
                for part in (own.slice(at, most) for at in range(0, own.num_rows, most)):
                    one = {c: pa.array([part[c].to_pylist()], pa.list_(part[c].type)) for c in part.schema.names if c != "vector"}
                    one["vectors"] = pa.array([part["vector"].flatten().to_numpy()], pa.list_(pa.float64()))
                    yield pa.RecordBatch.from_pydict({"size": [int(size)], **one})

    others = [f for f in rows.schema.fields if f.name != "vector"]
    shape = ", ".join(["size long", *(f"{f.name} array<{f.dataType.simpleString()}>" for f in others), "vectors array<double>"])
    blocks = rows.mapInArrow(pack, shape)
    return blocks.select(F.struct("*").alias(name))


def first_columns(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """In each row, the first ``most`` allowed columns by falling score, ties to the left."""
    most = min(most, scores.shape[1])
    ranked = np.where(allowed, scores, -np.inf)
    last = np.partition(ranked, -most, axis=1)[:, -most]
    i, j = np.nonzero(allowed & (scores >= last[:, None]))
    order = np.lexsort((j, -scores[i, j], i))
    i, j = i[order], j[order]
    first = np.arange(len(i)) - np.searchsorted(i, i) < most
    return i[first], j[first]


def _compare(pairs: DataFrame, most: int, least_percent: int | None) -> DataFrame:
    """For each anchor of a block pair, its best positives there; or, with
    ``least_percent``, the best negatives in the window of each known positive."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch["anchors"], batch["rows"]):
                column = lambda block, name: block[name].values.to_numpy(zero_copy_only=False)
                size = a["size"].as_py()
                if size != b["size"].as_py():
                    continue
                scores = column(a, "vectors").reshape(-1, size) @ column(b, "vectors").reshape(-1, size).T
                scores = np.clip(scores, -(2.0**62), 2.0**62)
                anchor, other = column(a, "id"), column(b, "id")
                same = column(a, "label")[:, None] == column(b, "label")
                if least_percent is None:
                    i, j = first_columns(scores, same & (anchor[:, None] != other), most)
                else:
                    found = [np.zeros((0, 2), np.int64)]
                    known = a["positives"].as_py()
                    for at in range(max(map(len, known))):
                        best = np.array([p[at] if at < len(p) else np.nan for p in known], float)[:, None]
                        window = (100 * scores >= least_percent * best) & (scores <= best)
                        found.append(np.stack(first_columns(scores, window & ~same, most), 1))
                    i, j = np.unique(np.concatenate(found), axis=0).T
                yield pa.RecordBatch.from_pydict({
                    "anchor": anchor[i], "score": scores[i, j].astype(np.int64),
                    "is_negative": np.full(len(i), least_percent is not None), "other": other[j],
                })

    return pairs.mapInArrow(compare, _PAIR)


def _fill_windows(batches: Iterator[pa.RecordBatch], most: int, least_percent: int) -> Iterator[pa.RecordBatch]:
    """Read scores by anchor and falling score; a positive opens a window, which
    takes the negatives that follow until it is full or they score too low."""
    anchor, windows = None, []
    for batch in batches:
        found = []
        for row in zip(*(batch[c].to_pylist() for c in ("anchor", "score", "is_negative", "other"))):
            if row[0] != anchor:
                anchor, windows = row[0], []
            _, score, is_negative, other = row
            if not is_negative:
                windows.append([other, score, 0])
                continue
            windows = [w for w in windows if w[2] < most and 100 * score >= least_percent * w[1]]
            for window in windows:
                window[2] += 1
                found.append((anchor, window[0], window[2], other, window[1], score))
        columns = zip(*found) if found else [[]] * 6
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, steps: int = STEPS,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """For each anchor and positive, the hardest negatives.

    Entries are rounded down to whole numbers of ``1 / steps``, and a pair's score
    is the inner product of these numbers (exact up to 2**53). Higher scores come
    first, ties by smaller id. The anchors are the rows where ``is_anchor`` is
    true; an anchor's positives are its first ``positives`` other rows of the same
    label. Negatives have another label and at most the positive's score, and at
    least ``least_percent`` of it. Returns a row for each of the first
    ``negatives`` of them: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Every anchor is scored against all rows, so the work grows with the number of
    anchors times that of rows. Rows without an id or label, or whose vector is
    null, empty, or holds null or non-finite entries take no part. Vectors of
    different lengths are never compared. Of rows that repeat an id, the one with
    the lowest label, then vector, counts. Other columns are ignored.
    """
    entries = F.transform(F.col(vector_column), lambda c: c.cast("double"))
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), entries.alias("vector"), is_anchor.alias("is_anchor")
    )
    finite = "size(vector) > 0 and forall(vector, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))"
    whole = F.transform("vector", lambda c: F.floor(c * steps).cast("double")).alias("vector")
    rows = rows.where(f"id is not null and label is not null and {finite}").groupBy("id").agg(F.min(F.struct("label", whole, "is_anchor")).alias("row"))
    rows = stored(rows.select("id", F.xxhash64("row.label").alias("label"), "row.vector", "row.is_anchor"), "mining-rows")
    anchors = rows.where("is_anchor").drop("is_anchor")
    blocks = anchors.count() // ANCHORS + 1
    every = _blocks(rows.drop("is_anchor"), ROWS, "rows")

    # A few blocks of anchors against all rows: no row meets another by itself.
    against = lambda own: _blocks(own.repartition(blocks), ANCHORS, "anchors").crossJoin(every)
    ranked = [F.desc("score"), F.asc("other")]
    best = stored(top_n_per_group(_compare(against(anchors), positives, None), ["anchor"], ranked, positives).drop("rank"), "mining-positives")
    known = best.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("positives"))
    hard = _compare(against(anchors.join(known, "id")), negatives, least_percent)

    # At equal scores the positives come first, so that their windows are open.
    scores = best.unionByName(hard).repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "is_negative", "other")
    shape = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return scores.mapInArrow(lambda x: _fill_windows(x, negatives, least_percent), shape)
