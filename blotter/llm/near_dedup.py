"""Near-duplicate documents by word shingles, through a multi-index Hamming join.

Every document has a signature of 24 minimum hashes (32 bits each) of its
shingles. Signatures are split into 8 chunks of 3 values. Two signatures that
differ in at most 15 values have, by the pigeonhole principle, a chunk with at
most one difference, so they agree in one of the 3 keys that leave out one
value of that chunk: a join on these 24 keys finds every such pair. At a
Jaccard similarity of 0.75 a pair differs in more than 15 values with a
probability of about 4 in a million. Candidates are confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import U64, mix, slices, split_words, window_hashes, word_hashes
from blotter.operators.components import components
from blotter.session import stored

SHINGLE_WORDS = 5
CHUNKS, CHUNK_VALUES = 8, 3
# Candidates are thinned by 1024 two-bit minimum hashes. At similarity 0.75, 192
# of them differ on average, with a deviation of 12.5; 242 leaves 4 deviations.
SKETCH_VALUES, SKETCH_MAX_DIFFERENT = 1024, 242
_FACTORS = np.random.default_rng(75).integers(1, 2**62, CHUNKS * CHUNK_VALUES + SKETCH_VALUES, dtype=U64) * U64(2) + U64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = split_words(texts)
    hashes = word_hashes(words, fold_case=True)
    shingles = window_hashes(hashes, SHINGLE_WORDS)
    for at, to in zip(words.first[:-1], words.first[1:]):
        if to - at >= SHINGLE_WORDS:
            yield np.unique(shingles[at : to - SHINGLE_WORDS + 1])
        elif to > at:  # the whole text is one shorter shingle
            yield window_hashes(hashes[at:to], int(to - at)) ^ U64(to - at)
        else:
            yield np.zeros(0, U64)


def _minima(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    low = np.full(len(factors), 2**64 - 1, U64)
    step = 2**18 // len(factors)
    for at in range(0, len(shingles), step):
        low = np.minimum(low, (factors[:, None] * shingles[None, at : at + step]).min(1))
    return low >> U64(32)


def _keys(shingles: np.ndarray) -> np.ndarray:
    values = _minima(shingles, _FACTORS[: CHUNKS * CHUNK_VALUES]).reshape(CHUNKS, CHUNK_VALUES)
    kept = np.stack([values[:, 1] << U64(32) | values[:, 2], values[:, 0] << U64(32) | values[:, 2], values[:, 0] << U64(32) | values[:, 1]], 1)
    return mix(kept.ravel() + np.arange(1, kept.size + 1, dtype=U64) * U64(0x9E3779B97F4A7C15)).view(np.int64)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    two_bits = mix(_minima(shingles, _FACTORS[CHUNKS * CHUNK_VALUES :])) & U64(3)
    return (two_bits.reshape(-1, 32) << np.arange(0, 64, 2, dtype=U64)).sum(1, dtype=U64).view(np.int64)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        size, first, second, keys = [], [], [], []
        for s in shingle_sets(batch["text"]):
            size.append(len(s))
            first.append(mix(s).sum(dtype=U64).astype(np.int64))
            second.append(mix(s ^ U64(0xA5A5A5A5A5A5A5A5)).sum(dtype=U64).astype(np.int64))
            keys.append(_keys(s) if len(s) else np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(size, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), _lists(keys)],
            ["id", "n_shingles", "set_1", "set_2", "keys"],
        )


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows = [_sketch(s) for s in shingle_sets(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["id"], _lists(rows), batch["text"]], ["id", "sketch", "text"])


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(slices(batches, "text_a"), "text_b"):
        same = []
        for x, y in zip(shingle_sets(batch["text_a"]), shingle_sets(batch["text_b"])):
            both = len(np.intersect1d(x, y, assume_unique=True))
            same.append(100 * both >= percent * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))


def _close(sketch_a: str, sketch_b: str) -> str:
    """SQL: at most SKETCH_MAX_DIFFERENT of the two-bit values differ."""
    words = [f"({sketch_a}[{i}] ^ {sketch_b}[{i}])" for i in range(SKETCH_VALUES // 32)]
    return " + ".join(f"bit_count(({w} | shiftright({w}, 1)) & 6148914691236517205L)" for w in words) + f" <= {SKETCH_MAX_DIFFERENT}"


def near_duplicates(docs: DataFrame, percent: int = 75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets are similar.

    Texts are read in full, with A-Z as a-z. A document's set is its distinct
    five-word shingles, or the whole text as one when it is shorter. Documents
    are linked when ``100 * shared >= percent * united``; ``percent`` may be 75
    or more. Returns a row per input row: the id, ``n_shingles``,
    ``component_id`` (smallest id reachable by links, itself included) and
    ``kept`` (it is that id).

    Null, empty and blank texts have no shingles and stay alone. Rows repeating
    an id count as one document when they are linked. A row without an id is
    kept, belongs to no component and links nothing. Other columns are ignored.

    Equal sets are first collapsed into one representative. Candidates are then
    compared with the first and last document of their bucket, and then only
    across the components so found, so a large group of alike documents costs
    one comparison for each.
    """
    if percent < 75:
        raise ValueError("the keys guarantee pairs from a similarity of 75 percent up")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    facts = stored(texts.mapInArrow(_describe, "id long, n_shingles long, set_1 long, set_2 long, keys array<long>"), "shingle-facts")

    same_set = ["n_shingles", "set_1", "set_2"]
    classes = facts.where("n_shingles > 0 and id is not null").groupBy(same_set).agg(F.min("id").alias("class_id"))
    heads = facts.join(classes.withColumnRenamed("class_id", "id"), ["id", *same_set], "left_semi").dropDuplicates(["id", *same_set])
    keys = heads.select("id", F.explode("keys").alias("key"))
    buckets = keys.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("tail")).where("head < tail")
    members = stored(keys.join(buckets, "key"), "shingle-buckets")
    candidates = stored(
        texts.join(members.select("id").distinct(), "id", "left_semi").mapInArrow(_sketches, "id long, sketch array<long>, text string"),
        "shingle-candidates",
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        side = lambda x: candidates.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}"))
        return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(lambda x: _confirm(x, percent), "a long, b long")

    sketch = lambda x: candidates.select(F.col("id").alias(x), F.col("sketch").alias(f"sketch_{x}"))
    ends = F.explode(F.array("head", "tail")).alias("end")
    starred = members.select("id", ends).where("id <> end").select(F.least("id", "end").alias("a"), F.greatest("id", "end").alias("b")).distinct()
    starred = starred.join(sketch("a"), "a").join(sketch("b"), "b").where(_close("sketch_a", "sketch_b")).select("a", "b")
    links = stored(confirmed(starred), "shingle-links")

    known = members.join(components(links), "id", "left").withColumn("part", F.coalesce("component_id", "id"))
    mixed = known.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("key")
    open_members = stored(
        known.join(mixed, "key").select("key", "id", "part")
        .join(candidates.select("id", "sketch"), "id").join(heads.select("id", "keys"), "id"),
        "shingle-open",
    )
    x, y = (open_members.select("key", *(F.col(c).alias(f"{c}_{s}") for c in ("id", "part", "sketch", "keys"))) for s in "ab")
    # A pair is taken only at the first key that both have.
    first = "array_position(keys_a, key) = array_position(zip_with(keys_a, keys_b, (p, q) -> p = q), true)"
    across = x.join(y, "key").where("id_a < id_b and part_a <> part_b").where(_close("sketch_a", "sketch_b")).where(first)
    links = links.unionByName(confirmed(across.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))))

    classes = classes.join(components(links).withColumnRenamed("id", "class_id"), "class_id", "left")
    classes = classes.select(*same_set, F.coalesce("component_id", "class_id").alias("component_id"))
    found = facts.drop("keys").join(classes, same_set, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return found.select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
