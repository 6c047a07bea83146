"""Alerts on burglaries close to another one, while reports arrive.

Each batch adds its burglaries to a stored table kept by spans of days, and pairs
them with those already there in the same and neighbouring spans. A later row can
change a burglary's date or place. Its pairs are then found anew, and readers pass
over those of its former version: an alert counts while both of its burglaries are
as they were when it was written. Rows may so arrive in any order and however late,
and a batch that runs again after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.spatial import near_pairs
from blotter.plans.neighbourhoods import NEAR_DAYS, NEAR_METRES, burglary_rows
from blotter.streaming.incidents import BATCH_ID, run_available

_EVENT = ("date_occ", "lat", "lon")
_STORED = "dr_no string, date_occ date, lat double, lon double, batch_id long, span int"
_PAIR = ("dr_no", *_EVENT, "other_dr_no", "other_date_occ", "other_lat", "other_lon")


def burglaries(curated: DataFrame) -> DataFrame:
    """One burglary for each report number: its earliest date, then lowest point."""
    first = burglary_rows(curated).groupBy("dr_no").agg(F.min(F.struct(*_EVENT)).alias("e"))
    return first.select("dr_no", *[f"e.{c}" for c in _EVENT])


def close_pairs(new: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of a new and a known burglary up to 200 m and 28 days apart.

    They are joined by place and span of days at once, so only pairs near in both are made.
    """
    around = F.explode(F.array(*(F.col("span") + i for i in (-1, 0, 1)))).alias("span")
    now = new.select("dr_no", *_EVENT, around)
    then = known.select(*[F.col(c).alias(f"other_{c}") for c in ("dr_no", *_EVENT)], "span")
    near = near_pairs(now, then, NEAR_METRES[-1] / 1000, on=["span"], site_lat="other_lat", site_lon="other_lon")
    soon = F.abs(F.datediff("other_date_occ", "date_occ")) <= NEAR_DAYS[-1]
    pairs = near.where(soon & (F.col("dr_no") != F.col("other_dr_no")))
    return pairs.select(*_PAIR, (F.col("distance") * 1000).alias("distance_m"))


def write_alerts_to(curated: DataFrame, out: str, checkpoint: str) -> None:
    """Process all available curated rows into the burglaries and alerts under ``out``."""
    span = F.floor(F.unix_date("date_occ") / (NEAR_DAYS[-1] + 1)).cast("int")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = burglaries(batch).withColumn("span", span).withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
        new.write.mode("append").partitionBy("span").parquet(f"{out}/burglaries")
        known = spark.read.schema(_STORED).parquet(f"{out}/burglaries")
        new = known.where(F.col(BATCH_ID) == batch_id)
        spans = [r.span for r in new.select("span").distinct().collect()]
        recent = known.where(F.col("span").isin(sorted({s + i for s in spans for i in (-1, 0, 1)})))
        close_pairs(new.distinct(), recent.drop(BATCH_ID).distinct()).write.mode("append").parquet(f"{out}/alerts")

    query = (
        curated.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def current_alerts(spark: SparkSession, out: str) -> DataFrame:
    """One row per pair of burglaries as they now are, the earlier one first
    (on equal dates the one with the lower number)."""
    written = spark.read.schema(_STORED).parquet(f"{out}/burglaries")
    now = written.groupBy("dr_no").agg(F.min(F.struct(*_EVENT)).alias("e")).select("dr_no", *[f"e.{c}" for c in _EVENT])
    alerts = spark.read.parquet(f"{out}/alerts")
    other = now.select(*[F.col(c).alias(f"other_{c}") for c in now.columns])
    valid = alerts.join(now, now.columns, "left_semi").join(other, other.columns, "left_semi")

    one, two = F.struct("date_occ", "dr_no"), F.struct(F.col("other_date_occ").alias("date_occ"), F.col("other_dr_no").alias("dr_no"))
    pairs = valid.select(F.least(one, two).alias("first"), F.greatest(one, two).alias("second"), "distance_m")
    # A pair is found from either side; both measure the same distance but for rounding.
    pairs = pairs.groupBy("first", "second").agg(F.min("distance_m").alias("distance_m"))
    return pairs.select(
        F.col("first.dr_no").alias("first_dr_no"), F.col("second.dr_no").alias("second_dr_no"),
        F.datediff("second.date_occ", "first.date_occ").alias("days"), "distance_m",
    )
