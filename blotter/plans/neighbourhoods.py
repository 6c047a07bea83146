"""Reports on what lies near each incident point: the ZIP code of the nearest
geocoded point, the closest station of a district, repeat burglaries and
firearm hotspots.

Incidents are first counted per point, burglaries per point and day, so distances
are measured once for all reports that share them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.codes import area_number, is_firearm, is_located
from blotter.functions.geodesic import earth_centred_km
from blotter.operators.components import components
from blotter.operators.spatial import all_site_pairs, closest_sites, near_pairs, on_earth
from blotter.session import stored

# Distances closer than this (in km) tie.
TIE_KM = 0.000001

BURGLARY_CODE = "310"
# Upper edges of the distance bands in metres and of the day bands.
NEAR_METRES = (0, 100, 200)
NEAR_DAYS = (7, 14, 21, 28)

HOTSPOT_KM = 0.25
# A dense block has at least so many incidents around it, and one in so many of all.
HOTSPOT_INCIDENTS, HOTSPOT_SHARE = 5, 1000


def _located(curated: DataFrame) -> DataFrame:
    return curated.where(is_located() & on_earth())


def geocode_every_point(curated: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Each located point with a ZIP code, its distance and its incidents.

    Points with a geocode of their own take it, at distance 0; the others take
    the nearest one, ties to the lower ZIP text. Only those search for
    neighbours. Without any geocodes the ZIP code is NULL.
    """
    points = _located(curated).groupBy("lat", "lon").agg(F.count("*").alias("incidents")).checkpoint()
    own = geocodes.groupBy("lat", "lon").agg(F.min("zipcode").alias("zipcode")).withColumn("distance_km", F.lit(0.0))
    others = own.select(F.col("lat").alias("y"), F.col("lon").alias("x"), "zipcode")
    near = closest_sites(points.join(own, ["lat", "lon"], "left_anti"), others, tolerance_km=TIE_KM)
    near = near.groupBy("lat", "lon").agg(F.min("zipcode").alias("zipcode"), F.min("distance").alias("distance_km"))
    found = points.join(own.unionByName(near), ["lat", "lon"], "left")
    return found.select("lat", "lon", "zipcode", "distance_km", "incidents")


def best_station_per_district(curated: DataFrame, stations: DataFrame) -> DataFrame:
    """Per reporting district, the station with the smallest mean distance to
    its incidents (ties to the lower fid), against the stations now assigned.

    Every station is measured from every point of a district, as any of them can
    have the lowest mean. ``current_mean_km`` leaves out incidents whose area has
    no station.
    """
    counted = _located(curated).groupBy("rpt_dist_no", area_number("area").alias("area"), "lat", "lon")
    measured = all_site_pairs(counted.agg(F.count("*").alias("n")), stations)
    measured = measured.join(stations.select("fid", "division", "prec"), "fid")

    km = F.sum(F.col("distance") * F.col("n"))
    assigned = F.col("prec") == F.col("area")
    means = measured.groupBy("rpt_dist_no", "fid", "division").agg(
        F.sum("n").alias("incidents"), (km / F.sum("n")).alias("mean"),
        F.sum(F.when(assigned, F.col("distance") * F.col("n"))).alias("assigned_km"),
        F.sum(F.when(assigned, F.col("n"))).alias("assigned_n"),
    )
    means = means.withColumn("least", F.min("mean").over(Window.partitionBy("rpt_dist_no")))
    best = F.min(F.when(F.col("mean") <= F.col("least") + TIE_KM, F.struct("fid", "division", "mean")))
    return means.groupBy("rpt_dist_no").agg(
        F.max("incidents").alias("incidents"), best.alias("b"), (F.sum("assigned_km") / F.sum("assigned_n")).alias("current_mean_km")
    ).select(
        "rpt_dist_no", "incidents", F.col("b.fid").alias("best_fid"), F.col("b.division").alias("best_division"),
        F.col("b.mean").alias("best_mean_km"), "current_mean_km",
    )


def _band(value: Column, edges: tuple[int, ...], unit: int = 1) -> Column:
    """The first edge not below ``value``, which counts in ``unit`` of them; NULL beyond the last."""
    return F.coalesce(*(F.when(value <= edge / unit, F.lit(edge)) for edge in edges))


def burglary_rows(curated: DataFrame) -> DataFrame:
    """Located, dated and numbered reports of a burglary."""
    return _located(curated).where((F.col("crm_cd") == BURGLARY_CODE) & F.col("dr_no").isNotNull() & F.col("date_occ").isNotNull())


def near_repeat_burglaries(curated: DataFrame) -> DataFrame:
    """Pairs of burglaries close in space and time, against those expected if
    place and time had nothing to do with each other.

    A report number is one burglary: its earliest date, then lowest point.
    Burglaries are counted per point and day, and pairs are products of these
    counts, added up where they are found: no pair is stored or shuffled. Pairs are
    counted in both directions and halved.
    """
    events = burglary_rows(curated).groupBy("dr_no").agg(F.min(F.struct("date_occ", "lat", "lon")).alias("e"))
    day = F.unix_date("e.date_occ").alias("day")
    events = events.groupBy("e.lat", "e.lon", day).agg(F.count("*").alias("n")).checkpoint()

    others = events.select(F.col("lat").alias("y"), F.col("lon").alias("x"), F.col("day").alias("other_day"), F.col("n").alias("m"))
    apart = _band(F.abs(F.col("day") - F.col("other_day")), NEAR_DAYS).alias("max_days")
    same_day = F.col("day") == F.col("other_day")
    halved = lambda own: (F.sum(F.col("n") * F.col("m") - F.when(own, F.col("n")).otherwise(0)) / 2).cast("long")
    near = near_pairs(events, others, NEAR_METRES[-1] / 1000)
    itself = (F.col("lat") == F.col("y")) & (F.col("lon") == F.col("x")) & same_day
    near = near.select(_band(F.col("distance"), NEAR_METRES, 1000).alias("max_m"), apart, "n", "m", itself.alias("same"))
    both = near.groupBy("max_m", "max_days").agg(halved(F.col("same")).alias("pairs")).checkpoint()
    by_distance = both.groupBy("max_m").agg(F.sum("pairs").alias("near_pairs"))

    days = events.groupBy("day").agg(F.sum("n").alias("n"))
    # Days up to 28 apart lie in the same or neighbouring spans of 29 days.
    span = F.floor(F.col("day") / (NEAR_DAYS[-1] + 1))
    around = F.explode(F.array(span - 1, span, span + 1)).alias("span")
    later = days.select(F.col("day").alias("other_day"), F.col("n").alias("m"), span.alias("span"))
    by_days = days.select("*", around).join(later, "span").select(apart, "n", "m", same_day.alias("same"))
    by_days = by_days.groupBy("max_days").agg(halved(F.col("same")).alias("soon_pairs"))

    total = events.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).select((F.col("n") * (F.col("n") - 1) / 2).alias("all_pairs"))
    listed = lambda edges: F.explode(F.array(*map(F.lit, edges)))
    bands = total.select("*", listed(NEAR_METRES).alias("max_m")).select("*", listed(NEAR_DAYS).alias("max_days"))
    out = bands.join(by_distance, "max_m", "left").join(by_days, "max_days", "left").join(both, ["max_m", "max_days"], "left")
    none = F.lit(0).cast("long")
    expected = F.coalesce(F.col("near_pairs").cast("double") * F.col("soon_pairs") / F.nullif("all_pairs", F.lit(0.0)), F.lit(0.0))
    out = out.select("max_m", "max_days", F.coalesce("pairs", none).alias("pairs"), expected.alias("expected"))
    return out.withColumn("ratio", F.when(F.col("expected") > 0, F.col("pairs") / F.col("expected"))).orderBy("max_m", "max_days")


def firearm_hotspots(curated: DataFrame) -> DataFrame:
    """Groups of neighbouring blocks where firearm incidents concentrate.

    A block is dense when enough report numbers lie within 250 m of it. Dense
    blocks that close to each other share a hotspot, through chains of any
    length. Returns each hotspot's heaviest block (ties to the lower latitude,
    then longitude), its number of blocks and their incidents.
    """
    rows = _located(curated).where(is_firearm() & F.col("dr_no").isNotNull())
    blocks = stored(rows.groupBy("lat", "lon").agg(F.count_distinct("dr_no").alias("n")), "firearm-blocks")
    as_others = lambda df, *more: df.select(F.col("lat").alias("y"), F.col("lon").alias("x"), *more)
    around = near_pairs(blocks, as_others(blocks, F.col("n").alias("m")), HOTSPOT_KM)
    around = around.groupBy("lat", "lon", "n").agg(F.sum("m").alias("around"))

    total = blocks.agg(F.sum("n").alias("total"))
    enough = (F.col("around") >= HOTSPOT_INCIDENTS) & (F.col("around") * HOTSPOT_SHARE >= F.col("total"))
    # Blocks in one cube half as wide are always close, so cubes are linked instead of
    # blocks. As each has a good share of all incidents around it, there are few of them.
    cube = F.struct(*(F.floor(c / (HOTSPOT_KM / 2)).alias(axis) for axis, c in zip("xyz", earth_centred_km("lat", "lon"))))
    dense = stored(around.crossJoin(F.broadcast(total)).where(enough).select("lat", "lon", "n", cube.alias("id")), "dense-blocks")
    links = near_pairs(dense.select("lat", "lon", F.col("id").alias("a")), as_others(dense, F.col("id").alias("b")), HOTSPOT_KM)
    grouped = dense.join(components(links.select("a", "b")), "id", "left")
    heaviest = F.min(F.struct(-F.col("n"), "lat", "lon")).alias("top")
    spots = grouped.groupBy(F.coalesce("component_id", "id")).agg(heaviest, F.count("*").alias("blocks"), F.sum("n").alias("incidents"))
    return spots.select("top.lat", "top.lon", "blocks", "incidents")
