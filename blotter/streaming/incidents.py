"""Incident extracts as a stream: curation and reports kept current.

One stream reads the arriving extract files, parses them exactly as in batch
curation and removes repeats on all curated columns. Its state lives in the
query's checkpoint, so a row arriving again in a later batch, or after a
restart, adds nothing. That state holds every distinct row seen; on a cluster
use the RocksDB state store provider. The curated table goes to a Parquet file
sink, whose commit log makes each batch's files visible exactly once.

Reports follow that table as streams of their own, without a second copy of
the rows in state:

* running counts use update-mode aggregation; each batch's changed groups are
  appended with their batch id, and readers take each group's latest value,
  so a batch replayed after a failure writes identical rows and changes
  nothing;
* the nearest-station report keeps, per report number, the best candidate
  of each batch; readers reduce candidates per number and aggregate by year.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter import schemas
from blotter.functions.clock import day_part
from blotter.operators.curation import parse_extract
from blotter.plans import stations as station_plans
from blotter.plans.dayparts import STREET
from blotter.sources.tables import bind_by_position

BATCH_ID = "batch_id"


def read_extract_streams(
    spark: SparkSession, sources: Sequence[str], max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw extract rows arriving as Parquet files under ``sources`` (paths or
    globs, one per extract). Each extract binds by position to the declared
    schema, so their column names may differ. A batch takes all files that have
    arrived unless ``max_files_per_trigger`` limits them."""
    limit = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": max_files_per_trigger}
    extracts = []
    for source in sources:
        stream = spark.readStream.schema(spark.read.parquet(source).schema).options(**limit)
        extracts.append(bind_by_position(stream.parquet(source), schemas.RAW_EXTRACT_SCHEMA))
    return reduce(DataFrame.unionByName, extracts)


def curated_stream(raw: DataFrame) -> DataFrame:
    """Parsed rows, each distinct curated row once over the stream's life."""
    return parse_extract(raw).dropDuplicates(list(schemas.CURATED_COLUMNS))


def follow_curated(spark: SparkSession, curated: str) -> DataFrame:
    """Rows of the curated table at ``curated`` as the curating stream adds them."""
    return spark.readStream.schema(schemas.CURATED_SCHEMA).parquet(curated)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with the available-now trigger; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def curate_stream_to(raw: DataFrame, sink: str, checkpoint: str) -> None:
    """Process all available extract rows into the curated Parquet sink."""
    query = (
        curated_stream(raw)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def _append_batches(out: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(out)

    return write


def update_counts_to(counts: DataFrame, out: str, checkpoint: str) -> None:
    """Run an aggregating stream in update mode, appending changed groups."""
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_append_batches(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def latest_values(spark: SparkSession, out: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Each group's value from the latest batch that changed it."""
    rows = spark.read.parquet(out)
    latest = F.max_by(F.struct(*values), F.col(BATCH_ID))
    return rows.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[f"_v.{v}" for v in values])


def monthly_counts(curated: DataFrame) -> DataFrame:
    """Distinct curated rows per report year and month."""
    d = F.col("date_rptd")
    return (
        curated.where(d.isNotNull())
        .groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(F.count(F.lit(1)).alias("crime_total"))
    )


def street_day_part_counts(curated: DataFrame) -> DataFrame:
    """Distinct street rows per part of the day."""
    return (
        curated.where(F.col("premis_desc") == STREET)
        .groupBy(day_part("time_occ").alias("day_part"))
        .agg(F.count(F.lit(1)).alias("crime_total"))
    )


def nearest_candidates_to(
    curated: DataFrame, stations: DataFrame, out: str, checkpoint: str
) -> None:
    """For each batch of new distinct rows, append per report number the best
    located firearm row with its nearest station."""

    def write(batch: DataFrame, batch_id: int) -> None:
        best = station_plans.nearest_per_number(batch, stations)
        best.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(out)

    query = (
        curated.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def nearest_report_by_year(spark: SparkSession, out: str) -> DataFrame:
    """Yearly nearest-station report from the appended candidates: one row
    per report number (smallest distance, then lower fid, then earlier
    year), then mean distance and numbered rows per year."""
    cands = spark.read.parquet(out)
    best = F.min(F.struct(F.col("distance").isNull().alias("_u"), "distance", "fid", "year"))
    per_number = cands.groupBy("dr_no").agg(best.alias("b")).select("dr_no", "b.distance", "b.year")
    return (
        per_number.groupBy("year")
        .agg(F.round(F.avg("distance"), 3).alias("distance"), F.count("dr_no").alias("crime_total"))
        .orderBy("year")
    )
