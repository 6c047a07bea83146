"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.lookups import join_groups
from blotter.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"), F.count("*").alias("n"))
    hung = join_groups(both, lowest, ["a"], "n").where("b > a")
    return hung.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
    moved = join_groups(edges, lowest, ["a"], "n").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has the columns ``a`` and ``b``; the result has ``id`` and
    ``component_id``, one row per node with a link to another. Alternates the
    large-star and small-star steps, which hang every node on a smaller
    neighbour until each component is one star; the number of rounds grows
    with the logarithm of the longest chain, and each step is stored. The links of
    a node that has very many stay spread over tasks.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    mark = F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    before, now = None, edges.agg(*mark).first()
    while now != before:
        edges = stored(_small_star(stored(_large_star(edges), "links")), "links")
        before, now = now, edges.agg(*mark).first()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    )
