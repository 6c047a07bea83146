"""Shards of a table along a Hilbert curve over several of its columns.

Each column is cut into ranges of about equally many rows. A row's ranges are
the coordinates of a cell, and the Hilbert curve visits all cells so that
neighbours on the curve are neighbours in every column. Rows sorted along it and
cut into runs give files with narrow ranges in all of these columns at once, so
a filter on any of them skips most files.

All steps are Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import stored

BITS = 5  # a column has 2**BITS coordinates; 0 is for nulls


def _turns(n: int) -> tuple[list[int], list[int]]:
    """The curve's digit and next state, for each state and corner of an n-cube.

    A state is the corner where the curve enters a cube and the axis along which
    it leaves, after C. Hamilton, Compact Hilbert Indices, 2006.
    """
    corners = 2**n
    turn = lambda x, by: (x << by % n | x >> n - by % n) % corners
    gray = [i ^ i >> 1 for i in range(corners)]
    trailing_ones = lambda i: (~i & i + 1).bit_length() - 1
    digits, states = [], []
    for state in range(n * corners):
        entry, axis = divmod(state, n)
        for corner in range(corners):
            digit = gray.index(turn(corner ^ entry, n - (axis + 1) % n))
            enters = gray[(digit - 1) // 2 * 2] if digit else 0
            leaves = trailing_ones(digit - 1 + digit % 2) % n if digit else 0
            digits.append(digit)
            states.append((entry ^ turn(enters, axis + 1)) * n + (axis + leaves + 1) % n)
    return digits, states


def hilbert_index(coordinates: Sequence[Column], bits: int = BITS) -> Column:
    """The place on the Hilbert curve of a cell given by integers below ``2**bits``."""
    n = len(coordinates)
    digits, states = (F.lit(x) for x in _turns(n))

    def step(done: Column, level: Column) -> Column:
        corner = sum((F.getbit(c, level).cast("int") * 2**i for i, c in enumerate(coordinates)), F.lit(0))
        at = done["state"] * 2**n + corner
        return F.struct(F.get(states, at).alias("state"), (done["index"] * 2**n + F.get(digits, at)).alias("index"))

    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("index"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0), F.lit(-1)), start, step, lambda done: done["index"])


def _run(rows: DataFrame, order: Sequence[str], weight: str, pieces: int) -> DataFrame:
    """Cut ``rows`` in their order into ``pieces`` runs of about equal weight.

    Adds ``run`` and ``rank``, a row's number from 0. Rows are sorted by ranges
    that are dealt over tasks, and one sum of each range tells how much is ahead.
    """
    ranges = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "curve-ranges")
    sums = ranges.groupBy("part").agg(F.sum(weight).alias("held"), F.count("*").alias("n"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = sums.select(
        "part", (F.sum("held").over(ahead) - F.col("held")).alias("held_ahead"), (F.sum("n").over(ahead) - F.col("n")).alias("n_ahead"),
        F.sum("held").over(Window.partitionBy()).alias("total"),
    )
    own = Window.partitionBy("part").orderBy(*order)
    placed = ranges.withColumn("upto", F.sum(weight).over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    placed = placed.withColumn("rank", F.row_number().over(own) - 1).join(F.broadcast(sums), "part")
    middle = 2 * (F.col("held_ahead") + F.col("upto")) - F.col(weight)
    run = F.least(F.expr(f"{pieces - 1}L"), F.floor(middle.cast("decimal(38,0)") * pieces / (2 * F.col("total"))))
    return placed.select(*rows.columns, run.cast("int").alias("run"), (F.col("rank") + F.col("n_ahead")).alias("rank"))


def _coordinate(rows: DataFrame, dimension: str) -> Column:
    """The range that holds a row's value, numbered from 1 by the share of rows before it; 0 for null."""
    value = F.col(f"`{dimension}`")
    counts = rows.where(value.isNotNull()).groupBy(value.alias("value")).agg(F.count("*").alias("n"))
    cut = _run(counts, ["value"], "n", 2**BITS - 1)
    ranges = cut.groupBy("run").agg(F.min("value").alias("low")).orderBy("run").collect()
    if not ranges:
        return F.lit(0)
    not_above = F.filter(F.array(*(F.lit(r["low"]) for r in ranges)), lambda low: low <= value)
    return F.get(F.lit([0, *(r["run"] + 1 for r in ranges)]), F.size(not_above))


def cut_shards(
    docs: DataFrame, shards: int, dimensions: Sequence[str] = ("lang", "source", "n_chars"),
    id_column: str = "doc_id", size_column: str | None = None,
) -> DataFrame:
    """Put every row into a shard, along a Hilbert curve over ``dimensions``.

    Returns the rows of ``docs`` with ``shard`` (from 0) and ``slot``, the place
    inside it from 0 without gaps; columns that already have these names are
    replaced. Shards differ by at most one row, or, with a ``size_column`` of
    positive whole numbers, by about the size of one row.

    Columns of any type that can be sorted may be dimensions. Nulls come before
    all values. Rows in the same cell are ordered by id; repeated rows each have
    a slot of their own. A shard may be empty when there are few rows. All
    columns are carried along, so drop texts first where only the plan matters.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    curve = hilbert_index([_coordinate(docs, d) for d in dimensions])
    size = F.lit(1) if size_column is None else F.col(f"`{size_column}`")
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), size.cast("long").alias("size"),
        curve.alias("curve"), F.col(f"`{id_column}`").alias("id"), F.monotonically_increasing_id().alias("number"),
    )
    cut = _run(rows, ["curve", "id", "number"], "size", shards)
    first = cut.groupBy("run").agg(F.min("rank").alias("first"))
    return cut.join(F.broadcast(first), "run").select("row.*", F.col("run").alias("shard"), (F.col("rank") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int, **options: object) -> None:
    """Write ``docs`` as Parquet with a folder for each shard, in curve order.

    ``options`` are those of :func:`cut_shards`. Fails if ``path`` exists.
    """
    cut = cut_shards(docs, shards, **options)
    cut.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
