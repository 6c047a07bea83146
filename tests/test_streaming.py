"""Streams end equal to the batch reports, and resume without loss or repeats."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from blotter import jobs
from blotter.plans import calendar
from blotter.sources.tables import IncidentTables
from blotter.streaming import incidents as streams


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_reports_equal_batch(spark, sf0001):
    assert _same(jobs.stream_curate_incidents(spark, sf0001), jobs.curate_incidents(spark, sf0001))
    assert _same(jobs.stream_monthly_counts(spark, sf0001), jobs.monthly_incident_counts(spark, sf0001))
    assert _same(
        jobs.stream_street_day_parts(spark, sf0001),
        jobs.street_day_parts(spark, sf0001).select("day_part", "crime_total"),
    )
    assert _same(
        jobs.stream_nearest_station_by_year(spark, sf0001), jobs.nearest_station_by_year(spark, sf0001)
    )


def test_restart_resumes_without_loss(spark, sf0001):
    """The extracts name their columns differently, and more files arrive
    between two runs of all streams."""
    t = IncidentTables(spark, sf0001)
    older, newer = t.extracts()
    newer = newer.toDF(*[f"column {i}" for i in range(len(newer.columns))])
    work = tempfile.mkdtemp(prefix="stream-")
    sources = [f"{work}/older", f"{work}/newer"]
    table = f"{work}/curated"
    counts = {
        "months": streams.monthly_counts,
        "parts": streams.street_day_part_counts,
        "days": calendar.daily_counts_by_area,
    }
    for run in range(2):
        for extract, source in zip((older, newer), sources):
            half = F.pmod(F.hash(*[F.col(f"`{c}`") for c in extract.columns]), F.lit(2)) == run
            extract.where(half).write.mode("append").parquet(source)
        streams.curate_stream_to(streams.read_extract_streams(spark, sources, 1), table, f"{work}/ck")
        for name, build in counts.items():
            followed = streams.follow_curated(spark, table)
            streams.update_counts_to(build(followed), f"{work}/{name}", f"{work}/{name}-ck")
        followed = streams.follow_curated(spark, table)
        streams.nearest_candidates_to(followed, t.stations(), f"{work}/near", f"{work}/near-ck")
    assert _same(spark.read.parquet(table), t.curated())
    months = streams.latest_values(spark, f"{work}/months", ["year", "month"], ["crime_total"])
    assert _same(months, jobs.monthly_incident_counts(spark, sf0001))
    parts = streams.latest_values(spark, f"{work}/parts", ["day_part"], ["crime_total"])
    assert _same(parts, jobs.street_day_parts(spark, sf0001).select("day_part", "crime_total"))
    days = streams.latest_values(spark, f"{work}/days", ["area", "day"], ["daily"])
    assert _same(calendar.with_trailing_total(days), jobs.rolling_28_day_counts_by_area(spark, sf0001))
    near = streams.nearest_report_by_year(spark, f"{work}/near")
    assert _same(near, jobs.nearest_station_by_year(spark, sf0001))
