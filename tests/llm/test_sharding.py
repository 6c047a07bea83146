"""Shards along a Hilbert curve: the curve itself, exact cuts, odd rows and file pruning."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from blotter.llm.sharding import cut_shards, hilbert_index, write_shards

SCHEMA = "doc_id long, lang string, source string, n_chars long, text string, slot string"


def made_up_rows(n):
    """Invented metadata; one source holds a third of all rows."""
    rng = random.Random(3)
    return [(i, rng.choice("abcd"), rng.choice(["big", f"s{rng.randrange(30)}", f"s{i % 7}"]), rng.randrange(1, 5000), f"text {i}", "x") for i in range(n)]


def test_curve_visits_every_cell_by_single_steps(spark):
    for n, bits in ((2, 4), (3, 3), (4, 2)):
        cells = spark.range(2 ** (n * bits)).select(*((F.shiftright("id", bits * i) % 2**bits).cast("int").alias(f"c{i}") for i in range(n)))
        placed = cells.select("*", hilbert_index([F.col(f"c{i}") for i in range(n)], bits).alias("at")).orderBy("at").collect()
        assert [r.at for r in placed] == list(range(2 ** (n * bits)))
        assert all(sum(abs(x - y) for x, y in zip(a[:n], b[:n])) == 1 for a, b in zip(placed, placed[1:]))


def test_every_row_once_in_even_shards(spark):
    rows = made_up_rows(1003)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = cut_shards(docs, 8).collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(r[0], r[4]) for r in rows]
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(8)) and {len(s) for s in slots.values()} == {125, 126}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    by_size = cut_shards(docs, 8, size_column="n_chars").groupBy("shard").agg(F.sum("n_chars").alias("n")).collect()
    assert max(r.n for r in by_size) - min(r.n for r in by_size) <= 2 * 5000


def test_odd_tables(spark):
    assert cut_shards(spark.createDataFrame([], SCHEMA), 8).count() == 0
    rows = [(None, None, None, None, None, None)] * 5 + [(1, "a", None, 3, "t", "y")] * 4 + [(2, "é" * 9000, "", -1, "", None)]
    found = cut_shards(spark.createDataFrame(rows, SCHEMA), 3).collect()
    assert sorted((r.shard, r.slot) for r in found) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (1, 2), (1, 3), (2, 0), (2, 1), (2, 2)]


def test_filters_on_any_column_skip_files(spark, tmp_path):
    write_shards(spark.createDataFrame(made_up_rows(4000), SCHEMA), f"{tmp_path}/out", 16)
    files = list(tmp_path.glob("out/shard=*/*.parquet"))
    assert sum(pq.read_metadata(f).num_rows for f in files) == 4000
    for column, value in (("lang", "b"), ("source", "s3"), ("n_chars", 2500)):
        at = pq.read_schema(files[0]).names.index(column)
        ranges = [pq.read_metadata(f).row_group(0).column(at).statistics for f in files]
        assert sum(r.min <= value <= r.max for r in ranges) <= 0.75 * len(files), column
