"""Exact duplicates by two passes with a Bloom filter.

The first pass builds a filter of the text hashes that may occur twice: each
task sends only the positions its hashes set, two bytes each, and positions set
by two different hashes or rows stay. The second pass tests every row. Rows
that cannot repeat go straight through; only the others are shuffled and
compared by SHA-256.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.lookups import join_groups
from blotter.session import stored

BLOCK_BITS = 1 << 16
BITS_PER_ROW = 16
MAX_FILTER_MB = 64


def normalised(text: Column) -> Column:
    """Text with each run of spaces and control characters 9 to 13 as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _positions(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, count = np.unique(batch["hash"].to_numpy().view(np.uint64), return_counts=True)
        hashes = np.repeat(hashes, np.minimum(count, 2))  # twice is enough to stay
        block = np.tile((hashes % np.uint64(blocks)).astype(np.int64), 2)
        spot = np.concatenate([(hashes >> np.uint64(s)).astype(np.uint16) for s in (48, 32)])
        order = np.argsort(block, kind="stable")
        ids, first = np.unique(block[order], return_index=True)
        parts = [x.tobytes() for x in np.split(spot[order], first[1:])] if len(ids) else []
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(parts, pa.binary())], ["block", "spots"])


def _repeated_bits(block: pa.Table) -> pa.Table:
    count = np.zeros(BLOCK_BITS, np.int64)
    for spots in block["spots"]:
        count += np.bincount(np.frombuffer(spots.as_py(), np.uint16), minlength=BLOCK_BITS)
    bits = np.packbits(count > 1, bitorder="little").view(np.int64)
    return pa.table({"block": block["block"][:1], "bits": pa.array([bits], pa.list_(pa.int64()))})


def split_repeats(rows: DataFrame, hashes: DataFrame, total: int) -> DataFrame:
    """Add ``may_repeat`` to rows: whether their ``hash`` may occur twice in ``hashes``.

    ``total`` is the number of these hashes. The filter has 16 to 32 bits for each row up to ``MAX_FILTER_MB``, its size
    when broadcast. Beyond that more rows pass it, and results stay exact.
    """
    most = MAX_FILTER_MB * 8 * 2**20 // BLOCK_BITS
    blocks = min(most, 1 << max(0, (total * BITS_PER_ROW // BLOCK_BITS).bit_length()))
    spots = hashes.select("hash").mapInArrow(lambda x: _positions(x, blocks), "block long, spots binary")
    bits = spots.groupBy("block").applyInArrow(_repeated_bits, "block long, bits array<long>")
    block = F.expr(f"hash & {blocks - 1}L")
    found = rows.withColumn("block", block).join(F.broadcast(bits), "block", "left")
    is_set = lambda by: f"(shiftright(bits[cast(shiftrightunsigned(hash, {by}) & 65535 as int) div 64], cast(shiftrightunsigned(hash, {by}) & 63 as int)) & 1) = 1"
    return found.withColumn("may_repeat", F.coalesce(F.expr(f"{is_set(48)} and {is_set(32)}"), F.lit(False))).drop("block", "bits")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group equal texts: which row stays, and how many there are.

    Texts are equal when they are identical after each run of spaces and
    control characters 9 to 13 becomes one space. Null counts as empty. Returns
    a row per input row: the id, ``keep_id`` (smallest id of the group),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. Exactly
    one row of each group is kept, also among rows repeating an id; rows without
    an id stay only when no equal text has one. Other columns are ignored.
    """
    digest = F.sha2(normalised(F.col(text_column)), 256)
    prints = docs.select(F.col(id_column).cast("long").alias("id"), F.unhex(digest).alias("print"))
    prints = stored(prints.withColumn("hash", F.xxhash64("print")), "text-prints")
    split = split_repeats(prints, prints, prints.count())

    alone = split.where("not may_repeat").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "print"
    )
    rows = stored(split.where("may_repeat").groupBy("print", "id").agg(F.count("*").alias("n")), "text-repeats")
    groups = stored(rows.groupBy("print").agg(F.min("id").alias("keep_id"), F.sum("n").alias("group_size")), "text-groups")
    again = join_groups(rows, groups, ["print"], "group_size").withColumn("copy", F.explode(F.expr("sequence(1L, n)")))
    again = again.select("id", "keep_id", "group_size", F.expr("id <=> keep_id and copy = 1").alias("kept"), "print")
    return alone.unionByName(again).select(
        F.col("id").alias(id_column), "keep_id", "group_size", "kept", F.lower(F.hex("print")).alias("text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, all columns.

    Texts that cannot repeat are not shuffled.
    """
    columns = docs.columns
    digest = F.sha2(normalised(F.col(text_column)), 256)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), F.unhex(digest).alias("print"))
    rows = rows.withColumn("hash", F.xxhash64("print"))
    split = split_repeats(rows, rows, docs.count())
    order = F.struct(F.col(f"row.`{id_column}`").isNull(), F.col(f"row.`{id_column}`"))
    first = split.where("may_repeat").groupBy("print").agg(F.min_by("row", order).alias("row"))
    return split.where("not may_repeat").select("row.*").unionByName(first.select("row.*"))
