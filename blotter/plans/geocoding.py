"""Reverse geocoding of incidents to ZIP codes by exact coordinates.

Coordinates match only when both doubles are equal; nothing is rounded, and
NULL matches nothing. Where a report only needs counts, incidents are first
counted per point (and other keys) so the join moves one row per point and
task, however many reports a busy block has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.codes import is_located
from blotter.operators.lookups import join_on_point
from blotter.plans.sqltext import over_curated


def incidents_with_zip(curated: DataFrame, geocodes: DataFrame) -> DataFrame:
    """One row per (curated row, geocode row) with equal coordinates."""
    rows = curated.select("dr_no", "lat", "lon", "vict_descent")
    return join_on_point(rows, geocodes.select("lat", "lon", "zipcode")).select(
        "dr_no", "lat", "lon", "vict_descent", "zipcode"
    )


def descent_by_zip(curated: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Curated rows per ZIP and victim descent code; repeated geocode rows do
    not multiply a row."""
    per_point = (
        curated.where(F.col("vict_descent").isNotNull())
        .groupBy("lat", "lon", "vict_descent")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    point_zips = geocodes.select("lat", "lon", "zipcode").distinct()
    return (
        per_point.join(point_zips, ["lat", "lon"])
        .groupBy("zipcode", "vict_descent")
        .agg(F.sum("c").alias("crimes"))
    )


def geocode_join_fanout(curated: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Report numbers whose rows match two or more geocode rows in total."""
    per_number = (
        curated.where(F.col("dr_no").isNotNull())
        .groupBy("dr_no", "lat", "lon")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    per_point = geocodes.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("geo_rows"))
    return (
        join_on_point(per_number, per_point)
        .groupBy("dr_no")
        .agg(F.sum(F.col("rows") * F.col("geo_rows")).alias("matches"))
        .where(F.col("matches") >= 2)
    )


def ungeocoded_points(curated: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Located incident points with no geocode row, and their incident counts."""
    points = (
        curated.where(is_located()).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("incidents"))
    )
    return points.join(geocodes.select("lat", "lon"), ["lat", "lon"], "left_anti")


INCIDENTS_WITH_ZIP_SQL = over_curated(
    """SELECT c.dr_no, c.lat, c.lon, c.vict_descent, g.zipcode
FROM curated c JOIN reverse_geocodes g ON c.lat = g.lat AND c.lon = g.lon"""
)

DESCENT_BY_ZIP_SQL = over_curated(
    """SELECT g.zipcode, c.vict_descent, count(*) AS crimes
FROM curated c JOIN (SELECT DISTINCT lat, lon, zipcode FROM reverse_geocodes) g
  ON c.lat = g.lat AND c.lon = g.lon
WHERE c.vict_descent IS NOT NULL GROUP BY 1, 2"""
)

GEOCODE_JOIN_FANOUT_SQL = over_curated(
    """SELECT c.dr_no, count(*) AS matches
FROM curated c JOIN reverse_geocodes g ON c.lat = g.lat AND c.lon = g.lon
WHERE c.dr_no IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""
)

UNGEOCODED_POINTS_SQL = over_curated(
    """SELECT c.lat, c.lon, count(*) AS incidents FROM curated c
WHERE c.lat <> 0 AND c.lon <> 0
  AND NOT EXISTS (SELECT 1 FROM reverse_geocodes g WHERE g.lat = c.lat AND g.lon = c.lon)
GROUP BY 1, 2"""
)
