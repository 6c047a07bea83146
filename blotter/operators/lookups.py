"""Lookups: code labels, values by exact coordinates, and facts of each row's group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.codes import is_located

# Ways into which rows with a withheld location are split for a join.
WITHHELD_PARTS = 64
# A group with over one in so many of all rows isn't gathered in one task.
HEAVY_PART = 1_000


def label_codes(df: DataFrame, labels: DataFrame, code: str) -> DataFrame:
    """Left-join a code -> label table; unknown codes keep a NULL label.
    ``labels`` must hold each code at most once. Spark picks the join by size."""
    return df.join(labels, code, "left")


def join_on_point(rows: DataFrame, places: DataFrame, how: str = "inner") -> DataFrame:
    """Join on equal ``lat`` and ``lon``. Many rows share the withheld location
    (0, 0), so those are dealt over ``WITHHELD_PARTS`` keys by their own values,
    and the places at such points, normally none, are repeated for each key."""
    withheld = ~is_located()
    dealt = F.when(withheld, F.pmod(F.xxhash64(*rows.columns), F.lit(WITHHELD_PARTS)).cast("int")).otherwise(0)
    every = F.when(withheld, F.sequence(F.lit(0), F.lit(WITHHELD_PARTS - 1)))
    every = every.otherwise(F.array(F.lit(0)))
    keyed = places.withColumn("_part", F.explode(every))
    return rows.withColumn("_part", dealt).join(keyed, ["lat", "lon", "_part"], how).drop("_part")


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, how: str = "inner") -> DataFrame:
    """Join each row to its group, where one group may hold most of the rows.

    ``groups`` holds each value of ``keys`` once, with the number of its rows in
    ``size``. Groups of more than one row in ``HEAVY_PART``, at most that many,
    are broadcast, so their rows stay where they are; only the others meet by
    shuffle. ``how`` is ``inner`` or ``left``. Both tables are read twice.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_heavy = F.col(size) * HEAVY_PART > total
    heavy = F.broadcast(groups.where(is_heavy))
    apart = rows.join(heavy.select(*keys), keys, "left_anti")
    return rows.join(heavy, keys).unionByName(apart.join(groups.where(~is_heavy), keys, how))
