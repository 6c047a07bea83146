"""Estimates with bounded error, and a reproducible per-row sample.

Distinct counts use HyperLogLog++ and quantiles use Spark's approximate
percentile sketch; both merge partial states, so no group is gathered into
one task. The mocode ranking counts exactly: there are few distinct codes and
partial aggregation keeps that shuffle small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.codes import area_number, is_located
from blotter.plans.calendar import with_delay
from blotter.plans.codes import mocode_frequencies

# Relative standard deviation of distinct-count sketches.
DISTINCT_RSD = 0.01
# A block summary has two to this power of registers: a relative deviation of 0.8%.
SUMMARY_SIZE = 14
# Accuracy of percentile sketches: rank error at most 1/accuracy of the rows.
PERCENTILE_ACCURACY = 10_000


def _area_rows(curated: DataFrame) -> DataFrame:
    return curated.withColumn("area", area_number("area")).where(F.col("area").isNotNull())


def approx_distinct_blocks_by_area(curated: DataFrame) -> DataFrame:
    """Estimated distinct block points with located incidents per integer area."""
    rows = _area_rows(curated).where(is_located())
    return rows.groupBy("area").agg(
        F.approx_count_distinct(F.struct("lat", "lon"), DISTINCT_RSD).cast("bigint").alias("blocks")
    )


def approx_distinct_reports_by_month(curated: DataFrame) -> DataFrame:
    """Estimated distinct report numbers per report year and month."""
    d = F.col("date_rptd")
    rows = curated.where(d.isNotNull() & F.col("dr_no").isNotNull())
    return rows.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.approx_count_distinct("dr_no", DISTINCT_RSD).cast("bigint").alias("reports")
    )


def approx_median_delay_by_area(curated: DataFrame) -> DataFrame:
    """Per integer area: rows with both dates and an estimated median delay in days."""
    rows = with_delay(_area_rows(curated))
    return rows.groupBy("area").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.percentile_approx("delay", 0.5, PERCENTILE_ACCURACY).cast("int").alias("median_delay"),
    )


def approx_nearest_distance_quantiles(nearest: DataFrame) -> DataFrame:
    """Per division of the nearest station: rows and estimated median and
    90th percentile distance, from rows of nearest-station distances."""
    q = F.percentile_approx("distance", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        nearest.where(F.col("division").isNotNull())
        .groupBy("division")
        .agg(F.count(F.lit(1)).alias("incidents"), q.alias("q"))
        .select("division", "incidents", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_top_mocodes(curated: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent modus-operandi codes and their occurrences."""
    counts = mocode_frequencies(curated)
    return counts.orderBy(F.col("occurrences").desc(), "mocode").limit(n).select("mocode", "occurrences")


def sample_incidents_by_area(curated: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each curated row with an integer area independently with
    probability ``fraction``.

    The draw is a 64-bit hash of the seed and the whole row, so a seed gives
    the same sample however the table is split into partitions or files.
    """
    scale = 1 << 53
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in curated.columns]), F.lit(scale)) / scale
    kept = curated.where(draw < fraction)
    return _area_rows(kept).select("dr_no", "area", "date_rptd", "crm_cd", "lat", "lon")


def month_block_summaries(curated: DataFrame) -> DataFrame:
    """One small summary per report month of the blocks with located incidents.

    Summaries merge in any order, and repeated rows don't change them. New rows of a
    month need only that month's summary made again.
    """
    rows = curated.where(is_located() & F.col("date_rptd").isNotNull())
    block = F.hll_sketch_agg(F.xxhash64("lat", "lon"), SUMMARY_SIZE)
    return rows.groupBy(F.trunc("date_rptd", "month").alias("month")).agg(block.alias("summary"))


def distinct_blocks_any_period(summaries: DataFrame) -> DataFrame:
    """Estimated distinct blocks with incidents in every span of report months.

    Each first month takes in the summaries of the later months one by one, so a span
    costs a single merge.
    """
    first = summaries.select(F.col("month").alias("first_month"))
    spans = first.join(F.broadcast(summaries), F.col("first_month") <= F.col("month"))
    upto = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = F.hll_sketch_estimate(F.hll_union_agg("summary").over(upto))
    return spans.select("first_month", F.col("month").alias("last_month"), merged.alias("blocks"))
