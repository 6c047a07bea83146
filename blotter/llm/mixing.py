"""Mixing sources to target weights by weighted fair queueing.

Each source's documents queue in shuffled order, up to three passes long. A
document's virtual finish time is the number of words its source has sent by
then, divided by the source's target. Served in that order, every source
advances in step with its target; the mix ends where the total budget is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import stored

ROWS_PER_BUCKET = 10_000
MAX_PASSES = 3


def source_targets(sizes: DataFrame, weights: Sequence[float], passes: int = MAX_PASSES) -> DataFrame:
    """Share the words of all sources among them by weight.

    ``sizes`` has a row per source with its ``source_size``. Sources take the
    weights in turn, by code point, null last. No target exceeds ``passes``
    times the source's size; the excess is shared again by weight until none
    is above. The shares are found at once: with sources in order of cap by
    weight, the full ones come first, and the rest divide what is left.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    listed = F.array(*(F.lit(float(w)) for w in weights))
    rows = sizes.withColumn("weight", F.get(listed, F.pmod(turn, F.lit(len(weights))))).withColumn("cap", F.col("source_size") * passes)
    every = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / weight_left)
    rows = rows.withColumn("full", F.col("cap") / F.col("weight") <= F.col("level"))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(every)["level"]
    return rows.select("source", "source_size", F.when(F.col("full"), F.col("cap").cast("double")).otherwise(F.col("weight") * level).alias("target"))


def _draw(seed: int, id_column: str, text_column: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 0,
    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> DataFrame:
    """Decide how often each document enters a mix of all sources.

    A document's size is its number of words (runs other than spaces and
    control characters 9 to 13). The mix has as many words as all documents
    together. Returns a row per input row: the id, ``size``, ``source``,
    ``source_size``, ``target`` (words the source should give), ``copies`` (0
    to 3 whole copies of the document), ``taken`` (words they hold) and
    ``finish`` (when its first copy is due, from 0 to about 1: the mix's order)
    and ``draw`` (its place in the shuffle).

    Null and empty texts have size 0; they are never taken. A null source is a
    source of its own. The shuffle depends only on ids, texts and ``seed``, so
    reruns agree. Other columns are ignored.
    """
    size = F.coalesce(F.regexp_count(F.col(text_column), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    draw = _draw(seed, id_column, text_column)
    rows = docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"), size.alias("size"), draw.alias("draw"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "mix-sizes")
    buckets = max(1, rows.count() // ROWS_PER_BUCKET)
    rows = rows.withColumn("bucket", F.pmod(F.shiftrightunsigned("draw", 20), F.lit(buckets)))

    # Words queued before each document: those of earlier buckets, then its own.
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source", "bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("before"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sums = sums.join(source_targets(sizes, weights).withColumnRenamed("source", "of"), F.expr("source <=> of")).drop("of")
    facts = sums.select(F.col("source").alias("of"), F.col("bucket").alias("at"), "before", "source_size", "target")
    inside = Window.partitionBy("source", "bucket").orderBy("draw", "id", "row").rowsBetween(Window.unboundedPreceding, 0)
    queued = rows.withColumn("sent", F.sum("size").over(inside)).join(facts, F.expr("source <=> of and bucket = at"))
    queued = queued.withColumn("sent", F.col("sent") + F.col("before"))

    # Serve all copies in order of finish time until the budget is used.
    copies = queued.where("size > 0 and target > 0").select(
        "row", "size", "draw", F.explode(F.expr(f"transform(sequence(0, {MAX_PASSES - 1}), p -> (p * source_size + sent) / target)")).alias("finish")
    )
    order = "finish", "draw", "row"
    served = copies.repartitionByRange(buckets * MAX_PASSES, *order).withColumn("part", F.spark_partition_id())
    served = stored(served, "mix-order")
    parts = served.groupBy("part").agg(F.sum("size").alias("part_size"))
    parts = parts.withColumn("ahead", F.sum("part_size").over(Window.orderBy("part")) - F.col("part_size")).select("part", "ahead")
    running = F.sum("size").over(Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    budget = rows.agg(F.sum("size")).first()[0] or 0
    served = served.withColumn("served", running).join(F.broadcast(parts), "part")
    taken = served.where(F.col("served") + F.col("ahead") - F.col("size") / 2 <= budget).groupBy("row").agg(F.count("*").alias("copies"), F.min("finish").alias("finish"))
    return queued.join(taken, "row", "left").withColumn("copies", F.coalesce("copies", F.lit(0))).select(
        F.col("id").alias(id_column), "size", F.col("source").alias(source_column), "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"), "finish", "draw",
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes them.

    Decides as :func:`mix_sources` on ``doc_id``, ``text`` and ``source``, and
    keeps all columns. Rows repeating both id and text share their copies.
    """
    plan = mix_sources(docs, weights, seed).where("copies > 0").groupBy("draw").agg(F.sum("copies").alias("copies"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), _draw(seed, "doc_id", "text").alias("draw"))
    taken = rows.dropDuplicates(["draw"]).join(plan, "draw")
    return taken.select("row", F.explode(F.expr("sequence(1L, copies)"))).select("row.*")
