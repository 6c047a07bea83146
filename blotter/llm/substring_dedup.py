"""Removal of repeated passages through a compacted de Bruijn graph of words.

Each window of 20 words is an edge of the graph, from its first 19 words to
its last 19. The graph is compacted in two steps. Inside a text, neighbouring
windows with the same anchor (the five-word sequence with the lowest hash
inside them) form a short path of at most 16 edges. Equal windows have equal
anchors, so only paths whose anchor occurs twice can repeat, and equal paths
are merged into one with the place it occurs first. Then a join finds repeated
paths that always follow one another and never anything else. Their first
places stand side by side in one document, which confirms the join and brings
whole passages together, however long; each copy of a passage is then found by
its first path alone.

Only where an anchor has several different paths, that is where texts branch
off, are the short paths opened and compared edge by edge. Places (document,
word) then tell which windows start earlier elsewhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.words import U64, Words, mix, slices, split_words, window_hashes, word_hashes
from blotter.operators.lookups import join_groups
from blotter.session import stored

WINDOW_WORDS = 20
ANCHOR_WORDS = 5
_SPAN = WINDOW_WORDS - ANCHOR_WORDS + 1  # anchor candidates in a window: a power of two
_LAST_ID = 2**63 - 1
_KEY = ["id", "mark"]


def _paths(texts: pa.Array) -> tuple[Words, np.ndarray, dict[str, np.ndarray]]:
    """Words, window hashes, and the paths of all texts in order.

    ``first`` of the paths tells where each text's own begin; ``next`` is the
    content of the path behind each, 0 at the end of a text.
    """
    words = split_words(texts)
    hashes = word_hashes(words)
    windows, low = window_hashes(hashes, WINDOW_WORDS), window_hashes(hashes, ANCHOR_WORDS)
    place = np.arange(len(low))
    step = 1
    while step < _SPAN:  # leftmost minimum of the next 2, 4, 8, 16 candidates
        lower = low[step:] < low[:-step]
        low, place = np.where(lower, low[step:], low[:-step]), np.where(lower, place[step:], place[:-step])
        step *= 2
    sizes = np.diff(words.first)
    inside = np.arange(len(hashes)) + WINDOW_WORDS <= np.repeat(words.first[1:], sizes)
    at = np.flatnonzero(inside)
    begins = np.flatnonzero(np.diff(place[at], prepend=-1))
    count = np.diff(begins, append=len(at))
    start = at[begins]
    content = mix(windows[start] + mix(windows[start + count - 1] + count.astype(U64)))
    first = np.searchsorted(start, words.first)
    behind = np.append(content[1:], U64(0))[: len(content)]
    behind[first[1:][first[1:] > 0] - 1] = 0
    return words, windows, {"start": start, "count": count, "anchor": low[start], "content": content, "next": behind, "first": first}


def _joined(words: Words, row: int, kept: np.ndarray | None = None) -> bytes:
    """A text's words (those ``kept``) joined by single spaces."""
    at, to = words.first[row], words.first[row + 1]
    start, end = words.start[at:to], words.end[at:to]
    if kept is not None:
        start, end = start[kept], end[kept]
    if not len(start):
        return b""
    text = words.data[start[0] : end[-1]]
    edge = np.zeros(len(text) + 2, np.int8)  # each word goes with the gap byte behind it
    edge[start - start[0]] += 1
    edge[end - start[0] + 1] -= 1
    text = text[np.cumsum(edge[: len(text)]) > 0]
    return np.where((text >= 9) & (text <= 13), np.uint8(32), text).tobytes()


def _texts(texts: list[bytes], wanted: bool) -> dict[str, pa.Array]:
    out = {"kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())}
    return out | {"kept_text": pa.array([t.decode() for t in texts], pa.string())} if wanted else out


def _longs(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64) if x.dtype == U64 else x.astype(np.int64)


def _lists(x: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(first.astype(np.int32), _longs(x))


def _outline(batches: Iterator[pa.RecordBatch], wanted: bool) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words, _, paths = _paths(batch["text"])
        columns = {
            "id": batch["id"], "mark": batch["mark"], "n_words": pa.array(np.diff(words.first), pa.int64()),
            "anchors": _lists(paths["anchor"], paths["first"]),
        } | _texts([_joined(words, i) for i in range(batch.num_rows)], wanted)
        yield pa.RecordBatch.from_pydict(columns)


def _chosen(lists: pa.Array, first: np.ndarray, field: str | None = None) -> np.ndarray:
    """Positions in a whole batch of what ``lists`` (or their ``field``) names by its position in each text."""
    own = lists.flatten()
    own = own.field(field) if field else own
    return own.to_numpy() + np.repeat(first[:-1], lists.value_lengths().to_numpy())


def _repeatable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        _, _, paths = _paths(batch["text"])
        at = _chosen(batch["paths"], paths["first"])
        first = np.cumsum([0, *batch["paths"].value_lengths().to_numpy()])
        lists = {k: _lists(paths[k][at], first) for k in ("anchor", "content", "next")}
        yield pa.RecordBatch.from_pydict({"id": batch["id"], "mark": batch["mark"], "text": batch["text"], "paths": batch["paths"], **lists})


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words, windows, paths = _paths(batch["text"])
        at = _chosen(batch["paths"], paths["first"])
        count = paths["count"][at]
        edge = np.repeat(paths["start"][at] - np.cumsum(count) + count, count) + np.arange(count.sum())
        row = np.searchsorted(words.first, edge, "right") - 1
        yield pa.RecordBatch.from_pydict(
            {"edge": pa.array(_longs(windows[edge])), "id": batch["id"].take(pa.array(row)), "mark": batch["mark"].take(pa.array(row)),
             "start": pa.array(edge - words.first[row], pa.int64())}
        )


def _strip(batches: Iterator[pa.RecordBatch], wanted: bool) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words, _, paths = _paths(batch["text"])
        at, last = (_chosen(batch["passages"], paths["first"], end) for end in ("path", "last"))
        edges = _chosen(batch["edges"], words.first)
        cover = np.zeros(len(words.start) + 1, np.int64)
        np.add.at(cover, np.concatenate([paths["start"][at], edges]), 1)
        np.add.at(cover, np.concatenate([paths["start"][last] + paths["count"][last] - 1, edges]) + WINDOW_WORDS, -1)
        kept = np.cumsum(cover[:-1]) == 0
        own = [kept[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        removed = {"id": batch["id"], "mark": batch["mark"], "n_removed": pa.array([int((~k).sum()) for k in own], pa.int64())}
        yield pa.RecordBatch.from_pydict(removed | _texts([_joined(words, i, k) for i, k in enumerate(own)], wanted))


def _passages(paths: DataFrame) -> DataFrame:
    """Join repeated paths into the longest passages without a branch.

    ``paths`` holds each path once: its ``anchor`` and ``content``, the number
    ``n`` of its places, the ``first`` of them, and the content ``next`` of the
    path behind it, null if that differs between places. Two paths join if the
    second is behind the first everywhere and has no other places. As the first
    places of joined paths are neighbours too, a passage is a run of them in
    one document. Returns ``anchor``, ``content``, ``n`` and ``first`` of each
    passage's first path, and the number of paths ``behind`` that.
    """
    nodes = paths.select("first.*", "anchor", "content", "n", "next")
    before = nodes.select(*_KEY, (F.col("path") + 1).alias("path"), F.col("next").alias("content"), "n", F.lit(True).alias("joined"))
    run = F.count_if(F.col("joined").isNull()).over(Window.partitionBy(_KEY).orderBy("path"))
    runs = nodes.drop("next").join(before, [*_KEY, "path", "content", "n"], "left").withColumn("run", run)
    head = F.min(F.struct("path", "anchor", "content", "n")).alias("head")
    return runs.groupBy(*_KEY, "run").agg(head, (F.count("*") - 1).cast("int").alias("behind")).select(
        "head.anchor", "head.content", "head.n", F.struct(*_KEY, "head.path").alias("first"), "behind"
    )


def remove_repeats(docs: DataFrame, texts: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every passage of 20 or more words that starts earlier elsewhere.

    A word goes when a window of 20 consecutive words of its document covers
    it and the same window starts earlier: in a document with a smaller id, or
    in the same one before. Windows are judged on the texts as given, with
    words unchanged. Returns a row per input row: the id, ``n_words``,
    ``n_removed`` and ``kept_sha256`` of the kept words joined by one space;
    with ``texts`` also those words as ``kept_text``.

    Null and empty texts have no words. Documents without an id come after all
    others. Rows that repeat both id and text count as one document; rows that
    repeat only the id are ordered by a hash of their text. Other columns are
    ignored.
    """
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST_ID)).alias("id"), F.col(text_column).alias("text"))
    rows = rows.select("id", F.xxhash64("text").alias("mark"), "text")
    text_type = "kept_sha256 string" + ", kept_text string" * texts
    outline = stored(
        rows.mapInArrow(lambda x: _outline(x, texts), f"id long, mark long, n_words long, anchors array<long>, {text_type}"), "passage-outline"
    )

    places = outline.select(*_KEY, F.posexplode("anchors").alias("path", "anchor"))
    twice = stored(places.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "passage-anchors")
    listed = join_groups(places, twice, ["anchor"], "n").groupBy(_KEY).agg(F.array_sort(F.collect_set("path")).alias("paths"))
    columns = "paths array<int>, anchor array<long>, content array<long>, next array<long>"
    shared = stored(rows.join(listed, _KEY).mapInArrow(_repeatable, f"id long, mark long, text string, {columns}"), "passage-texts")

    zipped = F.explode(F.arrays_zip("paths", "anchor", "content", "next")).alias("p")
    paths = shared.select(*_KEY, zipped).select(*_KEY, F.col("p.paths").alias("path"), "p.anchor", "p.content", "p.next")
    place = F.struct("id", "mark", "path")
    behind = F.when(F.min("next") == F.max("next"), F.min("next")).alias("next")
    compact = stored(paths.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.count("*").alias("n"), behind), "passage-paths")
    passages = stored(_passages(compact.where("n > 1")), "passages")
    copies = join_groups(paths.drop("next"), passages, ["anchor", "content"], "n").where(place != F.col("first"))
    copies = copies.select(*_KEY, F.struct("path", (F.col("path") + F.col("behind")).alias("last")).alias("passage"))

    branching = compact.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    opened = compact.join(branching, "anchor").select("first.*").groupBy(_KEY).agg(F.array_sort(F.collect_set("path")).alias("paths"))
    edges = stored(
        shared.select(*_KEY, "text").join(opened, _KEY).mapInArrow(_edges, "edge long, id long, mark long, start long"),
        "passage-edges",
    )
    start = F.struct("id", "mark", "start")
    known = stored(edges.groupBy("edge").agg(F.min(start).alias("first"), F.count("*").alias("n")).where("n > 1"), "passage-known")
    later = join_groups(edges, known, ["edge"], "n").where(start != F.col("first")).select(*_KEY, "start")

    cuts = copies.unionByName(later, allowMissingColumns=True)
    cuts = cuts.groupBy(_KEY).agg(F.collect_set("passage").alias("passages"), F.collect_set("start").alias("edges"))
    cut = shared.select(*_KEY, "text").join(cuts, _KEY).mapInArrow(
        lambda x: _strip(x, texts), f"id long, mark long, n_removed long, {text_type}"
    )
    cut = cut.dropDuplicates(_KEY)
    new = [c for c in cut.columns if c.startswith("kept_")]
    found = outline.join(cut.select(*_KEY, "n_removed", *(F.col(c).alias(f"new_{c}") for c in new)), _KEY, "left")
    return found.select(
        F.when(F.col("id") != _LAST_ID, F.col("id")).alias(id_column), "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        *(F.coalesce(f"new_{c}", c).alias(c) for c in new),
    )
