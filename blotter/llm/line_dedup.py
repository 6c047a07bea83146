"""Removal of repeated and nearly repeated lines by deletion neighbourhoods.

Lines are compared word by word and may differ by one edit: a word replaced,
added or left out. Every line emits, as hashed keys, what remains of it without
each of its words. Two lines that differ by a replaced word share the key of
that place; with an added word, a key of the longer line is the shorter one.

Two lines within one edit always share their first or their last half. So only
lines that share a half with another emit their neighbourhood.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import U64, mix, slices, split_words, word_hashes
from blotter.session import stored

LEAST_WORDS = 8
_BASE = 0x9E3779B97F4A7C17
_UNBASE = pow(_BASE, -1, 2**64)
_LAST_ID = 2**63 - 1
_HALVES = [f"half_{i}" for i in range(4)]
_PLACE = ["id", "mark", "line"]


class _Ranges:
    """Hashes of runs of words, all taken from one running sum."""

    def __init__(self, hashes: np.ndarray):
        up, self.down = (np.full(len(hashes) + 1, base, U64) for base in (_BASE, _UNBASE))
        up[0] = self.down[0] = 1
        up, self.down = np.cumprod(up, dtype=U64), np.cumprod(self.down, dtype=U64)
        self.sums = np.concatenate([np.zeros(1, U64), np.cumsum(hashes * up[:-1], dtype=U64)])

    def whole(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Hashes of words a to b - 1."""
        return mix((self.sums[b] - self.sums[a]) * self.down[a] + (b - a).astype(U64))

    def without(self, a: np.ndarray, b: np.ndarray, i: np.ndarray) -> np.ndarray:
        """Hashes of words a to b - 1 without word i."""
        rest = self.sums[i] - self.sums[a] + (self.sums[b] - self.sums[i + 1]) * U64(_UNBASE)
        return mix(rest * self.down[a] + (b - a - 1).astype(U64))


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = split_words(batch["text"])
        ranges, a, b = _Ranges(word_hashes(words)), words.first[:-1], words.first[1:]
        n = b - a
        columns = {c: batch[c] for c in _PLACE}
        columns["whole"] = pa.array(ranges.whole(a, b).view(np.int64), mask=n == 0)
        # The first and last halves, also as a line one word shorter has them.
        for i, size in enumerate((n // 2, (n - 1) // 2)):
            skip = (n < LEAST_WORDS) | (i * n % 2 == 1)
            size = np.where(skip, 0, size)
            columns[f"half_{2 * i}"] = pa.array(ranges.whole(a, a + size).view(np.int64), mask=skip)
            columns[f"half_{2 * i + 1}"] = pa.array((ranges.whole(b - size, b) ^ U64(1)).view(np.int64), mask=skip)
        yield pa.RecordBatch.from_pydict(columns)


def _neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = split_words(batch["text"])
        a, b = (np.repeat(x, np.diff(words.first)) for x in (words.first[:-1], words.first[1:]))
        keys = _Ranges(word_hashes(words)).without(a, b, np.arange(len(a))).view(np.int64)
        keys = pa.ListArray.from_arrays(words.first.astype(np.int32), keys)
        yield pa.RecordBatch.from_pydict({c: batch[c] for c in [*_PLACE, "whole", "text"]} | {"keys": keys})


def within_one_edit(a: list[str], b: list[str]) -> bool:
    """Whether one word replaced, added or left out turns ``a`` into ``b``."""
    same = 0
    while same < min(len(a), len(b)) and a[same] == b[same]:
        same += 1
    return any(a[same + i :] == b[same + j :] for i, j in ((0, 0), (1, 1), (1, 0), (0, 1)))


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(*(([w for w in t.replace("\t", " ").replace("\r", " ").replace("\v", " ").replace("\f", " ").split(" ") if w] for t in batch[c].to_pylist()) for c in ("text", "text_before")))
        yield batch.select(["whole"]).filter(pa.array([within_one_edit(a, b) for a, b in pairs], pa.bool_()))


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the lines that repeat an earlier line, exactly or but for one word.

    Lines end at a line feed; they are compared by their words (runs other than
    spaces and control characters 9 to 13). A line goes when an equal line comes
    earlier (in a document with a smaller id, or before it in its own), or, from
    8 words up, one within one edit. Lines are judged on the input: one that goes
    still counts as earlier. Blank lines stay. Returns a row per input row: the
    id, ``n_lines``, ``n_removed`` and ``removed``, the numbers of those lines
    from 0, for :func:`without_lines`.

    A null text has no lines, an empty one a single blank line. Documents without
    an id come last. Rows that repeat id and text count as one document. Other
    columns are ignored.
    """
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST_ID)).alias("id"), F.xxhash64(text_column).alias("mark"), F.col(text_column).alias("text"))
    split = rows.select("id", "mark", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    place_type = "id long, mark long, line int"
    lines = stored(split.mapInArrow(_outline, f"{place_type}, whole long, " + ", ".join(f"{h} long" for h in _HALVES)).where("whole is not null"), "lines")

    place = F.struct(*_PLACE)
    firsts = stored(lines.groupBy("whole").agg(F.min(place).alias("first"), F.count("*").alias("n"), *(F.min(h).alias(h) for h in _HALVES)), "distinct-lines")
    halves = firsts.where("half_0 is not null").select("whole", F.explode(F.array(*_HALVES)).alias("half")).where("half is not null")
    shared = halves.groupBy("half").agg(F.min("whole").alias("low"), F.max("whole").alias("high")).where("low < high").select("half")
    wanted = halves.join(shared, "half").select("whole").distinct().join(firsts, "whole").select("whole", "first.*")
    by_text = wanted.groupBy("id", "mark").agg(F.collect_list(F.struct("line", "whole")).alias("wanted"))
    texts = rows.dropDuplicates(["id", "mark"]).join(by_text, ["id", "mark"]).withColumn("lines", F.split("text", "\n"))
    texts = texts.select("id", "mark", "lines", F.explode("wanted").alias("w")).select("id", "mark", "w.line", "w.whole", F.col("lines")[F.col("w.line")].alias("text"))
    near = stored(texts.mapInArrow(_neighbourhoods, f"{place_type}, whole long, text string, keys array<long>"), "line-neighbourhoods")

    keys = near.select("whole", place.alias("place"), F.posexplode("keys").alias("at", "key"))
    earliest = F.min(F.struct("place", "whole")).alias("before")
    replaced = keys.groupBy("at", "key").agg(earliest, F.count("*").alias("n")).where("n > 1")
    pairs = keys.join(replaced, ["at", "key"]).select("whole", "place", "before")
    shorter = near.select(F.col("whole").alias("key"), F.struct(place.alias("place"), "whole").alias("short"))
    added = keys.join(shorter, "key").select(F.struct("place", "whole").alias("long"), "short")
    pairs = pairs.unionByName(added.select("long.whole", "long.place", F.col("short").alias("before")))
    pairs = pairs.unionByName(added.select("short.whole", "short.place", F.col("long").alias("before")))
    pairs = pairs.where("before.place < place").select("whole", F.col("before.whole").alias("other")).distinct()
    text = near.select("whole", "text")
    checked = pairs.join(text, "whole").join(text.select(F.col("whole").alias("other"), F.col("text").alias("text_before")), "other")
    alike = checked.select("whole", "text", "text_before").mapInArrow(_verify, "whole long").distinct().withColumn("alike", F.lit(True))

    gone = firsts.join(alike, "whole", "left").where("n > 1 or alike").select("whole", "first", "alike")
    removed = lines.select(*_PLACE, "whole").join(gone, "whole").where(F.coalesce("alike", F.lit(False)) | (place != F.col("first")))
    removed = removed.groupBy("id", "mark").agg(F.array_sort(F.collect_set("line")).alias("removed"))
    counted = rows.select("id", "mark", F.coalesce(F.regexp_count("text", F.lit("\n")) + 1, F.lit(0)).alias("n_lines"))
    removed = counted.join(removed, ["id", "mark"], "left").withColumn("removed", F.coalesce("removed", F.expr("cast(array() as array<int>)")))
    return removed.select(F.when(F.col("id") != _LAST_ID, F.col("id")).alias(id_column), "n_lines", F.size("removed").alias("n_removed"), "removed")


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines numbered in ``removed``."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(removed, i)), "\n")
