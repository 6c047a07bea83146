"""Distances from incidents to police stations.

Stations are a small lookup, so incidents are not shuffled to find their nearest
one (see :mod:`blotter.operators.spatial`). Reports that only need counts first
collapse incidents to one row per block point (and area), so the geodesic
work and the shuffle scale with distinct points, not with report rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.codes import area_number, is_firearm, is_located
from blotter.functions.geodesic import with_geodesic_km
from blotter.operators.ranking import top_n_per_group
from blotter.operators.spatial import all_site_pairs, assigned_site, nearest_site, sites_within

# Radius of the "near a station" count, in km.
NEAR_RADIUS_KM = 1.0


def located(curated: DataFrame) -> DataFrame:
    """Rows with both coordinates present and non-zero."""
    return curated.where(is_located())


def firearm_rows(curated: DataFrame) -> DataFrame:
    """Located firearm incidents with a report date, and their report year."""
    rows = located(curated).where(is_firearm() & F.col("date_rptd").isNotNull())
    return rows.withColumn("year", F.year("date_rptd"))


def incident_assigned_distance(curated: DataFrame, stations: DataFrame) -> DataFrame:
    """Each located row with the station of its own area and the distance."""
    rows = located(curated).select("dr_no", "area", "lat", "lon")
    return assigned_site(rows, stations, area_number(F.col("area")), "prec")


def nearest_station_per_incident(curated: DataFrame, stations: DataFrame) -> DataFrame:
    """Each located row with its nearest station (ties to the lower fid)."""
    return nearest_site(located(curated).select("dr_no", "lat", "lon"), stations)


def incident_station_pairs(curated: DataFrame, stations: DataFrame) -> DataFrame:
    """Every located row with every station and their distance."""
    return all_site_pairs(located(curated).select("dr_no", "lat", "lon"), stations)


def _mean_and_count(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.round(F.avg("distance"), 3).alias("distance"), F.count("dr_no").alias("crime_total")
    )


def assigned_station_by_year(curated: DataFrame, stations: DataFrame) -> DataFrame:
    """Per report year: mean km from firearm incidents to their own area's
    station (rounded half up to metres) and the numbered rows."""
    rows = firearm_rows(curated).select("dr_no", "area", "lat", "lon", "year")
    measured = assigned_site(rows, stations, area_number(F.col("area")), "prec")
    return _mean_and_count(measured, "year").orderBy("year")


def assigned_station_by_division(curated: DataFrame, stations: DataFrame) -> DataFrame:
    """As :func:`assigned_station_by_year`, per station division."""
    rows = firearm_rows(curated).select("dr_no", "area", "lat", "lon")
    measured = assigned_site(rows, stations, area_number(F.col("area")), "prec")
    return _mean_and_count(measured, "division").orderBy(F.col("crime_total").desc(), "division")


def nearest_per_number(curated: DataFrame, stations: DataFrame) -> DataFrame:
    """Located firearm rows with their nearest station, reduced to one row per
    report number: smallest distance, then lower fid, then earlier year. All
    rows without a number act as one number. The reduction is an aggregate,
    so each task sends one row per number before the shuffle."""
    rows = firearm_rows(curated).select("dr_no", "lat", "lon", "year")
    near = nearest_site(rows, stations)
    best = F.min(
        F.struct(
            F.col("distance").isNull().alias("_undefined"),
            "distance",
            "fid",
            "year",
            "division",
        )
    )
    return near.groupBy("dr_no").agg(best.alias("b")).select(
        "dr_no", "b.distance", "b.fid", "b.year", "b.division"
    )


def nearest_station_by_year(curated: DataFrame, stations: DataFrame) -> DataFrame:
    """Per report year: mean km from firearm incidents (one per number) to the
    nearest station of any area, and the numbered rows."""
    return _mean_and_count(nearest_per_number(curated, stations), "year").orderBy("year")


def nearest_station_by_division(curated: DataFrame, stations: DataFrame) -> DataFrame:
    """As :func:`nearest_station_by_year`, per division of the nearest station."""
    per_number = nearest_per_number(curated, stations)
    return _mean_and_count(per_number, "division").orderBy(F.col("crime_total").desc(), "division")


def _blocks(curated: DataFrame) -> DataFrame:
    """Located rows counted per (integer area, point)."""
    return (
        located(curated)
        .groupBy(area_number("area").alias("area"), "lat", "lon")
        .agg(F.count(F.lit(1)).alias("c"))
    )


def top_blocks_per_area(curated: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` block points of each area with the most located rows; ties go
    to the lower latitude, then longitude."""
    blocks = _blocks(curated).where(F.col("area").isNotNull()).withColumnRenamed("c", "crime_total")
    top = top_n_per_group(blocks, ["area"], [F.desc("crime_total"), F.asc("lat"), F.asc("lon")], n)
    return top.select("area", "rank", "lat", "lon", "crime_total")


def incidents_near_stations(
    curated: DataFrame, stations: DataFrame, radius_km: float = NEAR_RADIUS_KM
) -> DataFrame:
    """Per station (all of them): located rows within ``radius_km``."""
    points = located(curated).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("c"))
    pairs = sites_within(points, stations, radius_km)
    near = pairs.groupBy("fid").agg(F.sum(F.when(F.col("within"), F.col("c"))).alias("n"))
    return (
        stations.select("fid", "division")
        .join(near, "fid", "left")
        .select("fid", "division", F.coalesce("n", F.lit(0)).cast("bigint").alias("incidents"))
    )


def station_assignment_mismatch(curated: DataFrame, stations: DataFrame) -> DataFrame:
    """Per integer area: located rows, and rows whose nearest station serves
    another precinct (every row of an area without a station)."""
    blocks = _blocks(curated).where(F.col("area").isNotNull())
    near = nearest_site(blocks, stations, keep=("prec",))
    other = F.coalesce(F.col("prec") != F.col("area"), F.lit(True))
    return near.groupBy("area").agg(
        F.sum("c").alias("incidents"), F.sum(F.when(other, F.col("c")).otherwise(0)).alias("mismatched")
    )


def station_catchment_comparison(curated: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station: rows assigned to it by area against rows for which it is
    nearest, each with its unrounded mean distance (NULL for an empty set).

    Located rows are counted per (area, point) once. Each block then yields one
    row for every station of its area and one for its nearest station.
    """
    of_area = stations.groupBy(F.col("prec").alias("area")).agg(
        F.collect_list(F.struct("fid", F.col("y").alias("lat"), F.col("x").alias("lon"))).alias("own")
    )
    near = nearest_site(_blocks(curated), stations, keep=("y", "x"))
    nearest = F.struct("fid", F.col("y").alias("slat"), F.col("x").alias("slon"), F.lit(False).alias("is_assigned"))
    own = F.transform(
        F.coalesce("own", F.array()),
        lambda s: F.struct(
            s.fid.alias("fid"), s.lat.alias("slat"), s.lon.alias("slon"), F.lit(True).alias("is_assigned")
        ),
    )
    # A place with no distances, such as a latitude of 95, is near no station but still assigned.
    known = F.filter(F.array(nearest), lambda s: s.fid.isNotNull())
    both = near.join(of_area, "area", "left").select("lat", "lon", "c", F.inline(F.concat(own, known)))
    rows = with_geodesic_km(both, "lat", "lon", "slat", "slon")

    def part(flag: bool, name_n: str, name_mean: str) -> list:
        mine = F.col("is_assigned") == flag
        measured = mine & F.col("distance").isNotNull()
        return [
            F.sum(F.when(mine, F.col("c")).otherwise(0)).alias(name_n),
            (
                F.sum(F.when(measured, F.col("c") * F.col("distance")))
                / F.sum(F.when(measured, F.col("c")))
            ).alias(name_mean),
        ]

    totals = rows.groupBy("fid").agg(
        *part(True, "assigned_incidents", "assigned_mean_km"),
        *part(False, "nearest_incidents", "nearest_mean_km"),
    )
    return stations.select("fid", "division").join(totals, "fid", "left").select(
        "fid",
        "division",
        F.coalesce("assigned_incidents", F.lit(0)).cast("bigint").alias("assigned_incidents"),
        F.coalesce("nearest_incidents", F.lit(0)).cast("bigint").alias("nearest_incidents"),
        "assigned_mean_km",
        "nearest_mean_km",
    )
