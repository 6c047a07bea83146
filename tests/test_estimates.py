"""Estimates within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from blotter import jobs
from blotter.functions.codes import area_number, is_located
from blotter.plans import estimates
from blotter.sources.tables import IncidentTables


def test_distinct_estimates_within_five_percent(spark, sf001):
    cur = IncidentTables(spark, sf001).curated()
    got = {r.area: r.blocks for r in estimates.approx_distinct_blocks_by_area(cur).collect()}
    exact = (
        cur.where(is_located()).withColumn("area", area_number("area")).where(F.col("area").isNotNull())
        .groupBy("area").agg(F.count_distinct("lat", "lon").alias("n")).collect()
    )
    assert set(got) == {r.area for r in exact}
    for r in exact:
        assert abs(got[r.area] - r.n) <= 0.05 * r.n


def test_median_delay_rank_bound(spark, sf001):
    cur = IncidentTables(spark, sf001).curated()
    pdf = estimates.with_delay(cur.withColumn("area", area_number("area")).where(F.col("area").isNotNull())).select(
        "area", "delay").toPandas()
    for r in estimates.approx_median_delay_by_area(cur).collect():
        delays = sorted(pdf[pdf.area == r.area].delay)
        n = len(delays)
        assert r.incidents == n
        ranks = [i + 1 for i, d in enumerate(delays) if d == r.median_delay]
        assert any(abs(k - 0.5 * n) <= 0.01 * n + 1 for k in ranks)


def test_top_mocodes_exact_counts(spark, sf001):
    top = jobs.approx_top_mocodes(spark, sf001).collect()
    freq = {r.mocode: r.occurrences for r in jobs.mocode_frequencies(spark, sf001).collect()}
    assert len(top) == 20
    assert all(freq[r.mocode] == r.occurrences for r in top)
    assert min(r.occurrences for r in top) >= sorted(freq.values(), reverse=True)[19]


def test_sample_is_reproducible_and_sized(spark, sf001):
    cur = IncidentTables(spark, sf001).curated()
    a = estimates.sample_incidents_by_area(cur, 0.01, seed=5)
    b = estimates.sample_incidents_by_area(cur.repartition(3), 0.01, seed=5)
    rows_a, rows_b = a.collect(), b.collect()
    assert sorted(rows_a, key=str) == sorted(rows_b, key=str)
    sizes = {r.area: r.n for r in cur.withColumn("area", area_number("area")).where(F.col("area").isNotNull())
             .groupBy("area").agg(F.count(F.lit(1)).alias("n")).collect()}
    kept: dict[int, int] = {}
    for r in rows_a:
        kept[r.area] = kept.get(r.area, 0) + 1
    for area, n in sizes.items():
        assert abs(kept.get(area, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
