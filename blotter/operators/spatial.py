"""Joins of points to sites by distance: nearest site, sites within a radius,
every pair, and each point's assigned site.

A small site table (police stations) is gathered into one array row and
broadcast, so points are never shuffled. For the nearest site, the spherical
distance to every site is computed first and only sites within
``PRUNE_FACTOR`` of the smallest one are measured on the ellipsoid; that
pruning is exact (see :mod:`blotter.functions.geodesic`).

Larger site tables join by cells: space is cut into cubes, and a point meets
the sites of its own cube and the touching ones. Cubes have no seams at the
poles or the date line.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geodesic import (
    MEAN_RADIUS_KM,
    PRUNE_FACTOR,
    earth_centred_km,
    geodesic_km,
    haversine_km,
    with_geodesic_km,
)

# Most sites to broadcast as one array; larger tables join by cells.
BROADCAST_SITES = 1_000
# Cell edges in km of the search for nearest sites. A point goes on to the next
# edge while a nearer site could lie beyond the touching cells; the last edge
# exceeds the Earth's diameter, so every point ends there.
CELL_EDGES_KM = (0.5, 2.0, 8.0, 64.0, 512.0, 4096.0, 16384.0)

_SITES = "_sites"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a variable."""
    return F.transform(F.array(value), body)[0]


def _is_small(sites: DataFrame) -> bool:
    return len(sites.select(F.lit(1)).take(BROADCAST_SITES + 1)) <= BROADCAST_SITES


def _site_array(sites: DataFrame, lat: str, lon: str, site_id: str, keep: Sequence[str]) -> DataFrame:
    fields = [F.col(lat).alias("lat"), F.col(lon).alias("lon"), F.col(site_id).alias("id")]
    fields += [F.col(k) for k in keep if k not in (site_id,)]
    return F.broadcast(sites.select(F.collect_list(F.struct(*fields)).alias(_SITES)))


def on_earth(lat: str = "lat", lon: str = "lon") -> Column:
    """Both coordinates are finite numbers and the latitude is within 90 degrees."""
    finite = F.abs(F.col(lon)) < float("inf")
    return F.coalesce((F.abs(F.col(lat)) <= 90) & finite, F.lit(False))


def _cell(lat: str, lon: str, edge_km: float) -> list[Column]:
    p, q = F.radians(F.col(lat)), F.radians(F.col(lon))
    axes = (F.cos(p) * F.cos(q), F.cos(p) * F.sin(q), F.sin(p))
    return [F.floor(a * (MEAN_RADIUS_KM / edge_km)) for a in axes]


def pairs_in_cells(
    points: DataFrame,
    sites: DataFrame,
    edge_km: float,
    *,
    site_lat: str = "y",
    site_lon: str = "x",
    distance: str = "distance",
) -> DataFrame:
    """Pairs of points (``lat``, ``lon``) and sites in the same or touching cells
    of ``edge_km``, with their distance: all pairs up to ``edge_km / PRUNE_FACTOR``
    apart, and some farther ones. Column names of both sides must differ."""
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    x, y, z = _cell("lat", "lon", edge_km)
    near = points.where(on_earth()).select("*", x.alias("_x"), y.alias("_y"), z.alias("_z"))
    for axis in ("_x", "_y", "_z"):
        near = near.withColumn("_step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("_step"))
    x, y, z = _cell(site_lat, site_lon, edge_km)
    cells = sites.where(on_earth(site_lat, site_lon)).select("*", x.alias("_x"), y.alias("_y"), z.alias("_z"))
    pairs = near.drop("_step").join(cells, ["_x", "_y", "_z"]).drop("_x", "_y", "_z")
    return with_geodesic_km(pairs, "lat", "lon", site_lat, site_lon, out=distance)


def near_pairs(
    points: DataFrame,
    sites: DataFrame,
    reach_km: float,
    *,
    on: Sequence[str] = (),
    site_lat: str = "y",
    site_lon: str = "x",
    distance: str = "distance",
) -> DataFrame:
    """Pairs of points (``lat``, ``lon``) and sites up to ``reach_km`` apart, at most
    5 km, that agree in the columns ``on``; with their distance.

    So near, the distance follows from the straight line through the Earth to within
    a few micrometres. Pairs come straight from the join, spread over all tasks, and
    are not shuffled. Other column names of both sides must differ.
    """
    # In cells twice as wide, a point reaches one neighbour along each axis.
    edge = 2 * (reach_km + 1e-6)
    near, others = points.where(on_earth()), sites.where(on_earth(site_lat, site_lon))
    for axis, a, b in zip("xyz", earth_centred_km("lat", "lon"), earth_centred_km(site_lat, site_lon)):
        near, others = near.withColumn(f"_p{axis}", a), others.withColumn(f"_s{axis}", b)
    for axis in "xyz":
        at = F.col(f"_p{axis}") / edge
        own, beside = F.floor(at), F.when(at - F.floor(at) < 0.5, -1).otherwise(1)
        near = near.withColumn(f"_{axis}", F.explode(F.array(own, own + beside)))
        others = others.withColumn(f"_{axis}", F.floor(F.col(f"_s{axis}") / edge))
    keys = [*on, "_x", "_y", "_z"]
    # Few bytes can make many pairs, so small tables are spread too.
    session = points.sparkSession
    tasks = max(2 * session.sparkContext.defaultParallelism, int(session.conf.get("spark.sql.shuffle.partitions")))
    pairs = near.repartition(tasks, *keys).join(others.repartition(tasks, *keys), keys)

    apart = [F.col(f"_p{axis}") - F.col(f"_s{axis}") for axis in "xyz"]
    line = F.sqrt(apart[0] * apart[0] + apart[1] * apart[1] + apart[2] * apart[2])
    pairs = pairs.withColumn(distance, line + line * line * line / (24 * MEAN_RADIUS_KM**2)).where(F.col(distance) <= reach_km)
    return pairs.drop(*[f"_{kind}{axis}" for kind in ("", "p", "s") for axis in "xyz"])


def closest_sites(
    points: DataFrame,
    sites: DataFrame,
    *,
    site_lat: str = "y",
    site_lon: str = "x",
    tolerance_km: float = 0.0,
    distance: str = "distance",
) -> DataFrame:
    """For each of the distinct points (``lat``, ``lon``), the sites no more than
    ``tolerance_km`` farther than its nearest one, for site tables of any size.

    Cells start small and grow only for points that have no site near enough, so
    dense areas never meet distant sites. Each pass is checkpointed.
    """
    per_point = Window.partitionBy("lat", "lon")
    left, found = points.select("lat", "lon").where(on_earth()).distinct(), None
    for edge in CELL_EDGES_KM:
        pairs = pairs_in_cells(left, sites, edge, site_lat=site_lat, site_lon=site_lon, distance=distance)
        reach = F.col("_least") + tolerance_km
        certain = reach * PRUNE_FACTOR <= edge if edge < CELL_EDGES_KM[-1] else F.lit(True)
        done = (
            pairs.withColumn("_least", F.min(distance).over(per_point))
            .where((F.col(distance) <= reach) & certain)
            .drop("_least")
            .checkpoint()
        )
        found = done if found is None else found.unionByName(done)
        left = left.join(done.select("lat", "lon"), ["lat", "lon"], "left_anti").checkpoint()
        if left.isEmpty():
            break
    return found


def _out_fields(site_id: str, keep: Sequence[str]) -> list[str]:
    return [site_id] + [k for k in keep if k != site_id]


def _site_field(struct_col: str, name: str, site_id: str) -> Column:
    return F.col(struct_col)["id" if name == site_id else name].alias(name)


def nearest_site(
    points: DataFrame,
    sites: DataFrame,
    *,
    point_lat: str = "lat",
    point_lon: str = "lon",
    site_lat: str = "y",
    site_lon: str = "x",
    site_id: str = "fid",
    keep: Sequence[str] = ("division",),
    distance: str = "distance",
) -> DataFrame:
    """Attach to every point its nearest site and the ellipsoidal distance.

    Equal distances go to the lower ``site_id``. Points whose distance is
    undefined (non-finite coordinates) keep NULL site columns. No rows are
    added or removed.
    """
    fields = _out_fields(site_id, keep)
    if not _is_small(sites):
        return _nearest_of_many(points, sites, point_lat, point_lon, site_lat, site_lon, fields, distance)
    arr = _site_array(sites, site_lat, site_lon, site_id, keep)
    plat, plon = F.col(point_lat), F.col(point_lon)

    spherical = F.transform(
        _SITES, lambda s: F.struct(haversine_km(plat, plon, s.lat, s.lon).alias("h"), s.alias("s"))
    )
    with_min = F.struct(
        spherical.alias("c"), F.array_min(F.transform(spherical, lambda c: c.h)).alias("m")
    )
    close = _let(with_min, lambda v: F.filter(v.c, lambda c: c.h <= v.m * F.lit(PRUNE_FACTOR)))
    base = points.crossJoin(arr).select(*points.columns, close.alias("_close"))

    # After exact pruning most points keep one candidate, which is the nearest.
    # Those near a bisector compare their few on the row itself.
    measured = F.transform(
        "_close",
        lambda c: F.struct(geodesic_km(plat, plon, c.s.lat, c.s.lon).alias("d"), c.s.id.alias("id"), c.s.alias("s")),
    )
    nearest = F.array_min(F.filter(measured, lambda m: m.d.isNotNull())).s
    winner = F.when(F.size("_close") > 1, nearest).otherwise(F.get("_close", F.lit(0)).s)
    one = base.select(*points.columns, winner.alias("_site"))
    one = with_geodesic_km(one, point_lat, point_lon, "_site.lat", "_site.lon", out="_km")
    defined = F.col("_km").isNotNull()
    return one.select(
        *points.columns,
        *[F.when(defined, F.col("_site")["id" if f == site_id else f]).alias(f) for f in fields],
        F.col("_km").alias(distance),
    )


def _nearest_of_many(
    points: DataFrame,
    sites: DataFrame,
    point_lat: str,
    point_lon: str,
    site_lat: str,
    site_lon: str,
    fields: Sequence[str],
    distance: str,
) -> DataFrame:
    """Nearest site by cells: found once per distinct point, then joined back."""
    renamed = sites.select(
        F.col(site_lat).alias("_slat"), F.col(site_lon).alias("_slon"), F.struct(*fields).alias("_site")
    )
    places = points.select(F.col(point_lat).alias("lat"), F.col(point_lon).alias("lon"))
    close = closest_sites(places, renamed, site_lat="_slat", site_lon="_slon", distance="_km")
    best = close.groupBy(F.col("lat").alias("_lat"), F.col("lon").alias("_lon")).agg(
        F.min(F.struct("_km", "_site")).alias("_best")
    )
    same = (F.col(point_lat) == F.col("_lat")) & (F.col(point_lon) == F.col("_lon"))
    return points.join(best, same, "left").select(
        *points.columns,
        *[F.col(f"_best._site.{f}").alias(f) for f in fields],
        F.col("_best._km").alias(distance),
    )


def sites_within(
    points: DataFrame,
    sites: DataFrame,
    radius_km: float,
    *,
    point_lat: str = "lat",
    point_lon: str = "lon",
    site_lat: str = "y",
    site_lon: str = "x",
    site_id: str = "fid",
    keep: Sequence[str] = (),
    distance: str = "distance",
    within: str = "within",
) -> DataFrame:
    """(point, site) pairs that may lie within ``radius_km``, with their
    distance and a ``within`` flag that is true for pairs no farther apart
    than the radius.

    Only sites whose spherical distance is within ``PRUNE_FACTOR`` times the
    radius (or in touching cells) are paired and measured, so every pair within
    the radius is present. Count or aggregate on ``within`` rather than filtering on it: a
    filter on a computed distance would be pushed into the distance steps.
    """
    reach = radius_km * PRUNE_FACTOR
    fields = _out_fields(site_id, keep)
    if _is_small(sites):
        arr = _site_array(sites, site_lat, site_lon, site_id, keep)
        plat, plon = F.col(point_lat), F.col(point_lon)
        close = F.filter(_SITES, lambda s: haversine_km(plat, plon, s.lat, s.lon) <= reach)
        pairs = points.crossJoin(arr).select(*points.columns, F.explode(close).alias("_s"))
    else:
        structs = F.struct(F.col(site_lat).alias("lat"), F.col(site_lon).alias("lon"), F.col(site_id).alias("id"), *keep)
        places = points.select(F.struct("*").alias("_p"), F.col(point_lat).alias("lat"), F.col(point_lon).alias("lon"))
        renamed = sites.select(F.col(site_lat).alias("_slat"), F.col(site_lon).alias("_slon"), structs.alias("_s"))
        pairs = pairs_in_cells(places, renamed, reach, site_lat="_slat", site_lon="_slon", distance="_km")
        pairs = pairs.select("_p.*", "_s")
    measured = with_geodesic_km(pairs, point_lat, point_lon, "_s.lat", "_s.lon", out=distance)
    return measured.select(
        *points.columns,
        *[_site_field("_s", f, site_id) for f in fields],
        distance,
        F.coalesce(F.col(distance) <= radius_km, F.lit(False)).alias(within),
    )


def all_site_pairs(
    points: DataFrame,
    sites: DataFrame,
    *,
    point_lat: str = "lat",
    point_lon: str = "lon",
    site_lat: str = "y",
    site_lon: str = "x",
    site_id: str = "fid",
    distance: str = "distance",
) -> DataFrame:
    """Every point with every site and their ellipsoidal distance.

    The output is points times sites rows by definition.
    """
    small = sites.select(site_id, site_lat, site_lon)
    s = small.select(
        F.col(site_id).alias("_sid"), F.col(site_lat).alias("_slat"), F.col(site_lon).alias("_slon")
    )
    pairs = points.crossJoin(s)
    measured = with_geodesic_km(pairs, point_lat, point_lon, "_slat", "_slon", out=distance)
    return measured.select(*points.columns, F.col("_sid").alias(site_id), distance)


def assigned_site(
    points: DataFrame,
    sites: DataFrame,
    point_key: Column,
    site_key: str,
    *,
    point_lat: str = "lat",
    point_lon: str = "lon",
    site_lat: str = "y",
    site_lon: str = "x",
    keep: Sequence[str] = ("fid", "division"),
    distance: str = "distance",
) -> DataFrame:
    """Join each point to the site whose ``site_key`` equals ``point_key`` and
    measure the distance; points without such a site drop."""
    cols = list(dict.fromkeys([site_key, site_lat, site_lon, *keep]))
    small = sites.select(*cols)
    renamed = small.select(*[F.col(c).alias(f"_site_{c}") for c in cols])
    joined = points.join(renamed, point_key == F.col(f"_site_{site_key}"), "inner")
    measured = with_geodesic_km(
        joined, point_lat, point_lon, f"_site_{site_lat}", f"_site_{site_lon}", out=distance
    )
    return measured.select(*points.columns, *[F.col(f"_site_{k}").alias(k) for k in keep], distance)
