"""Where further police stations would most shorten the way to incidents.

This is a k-median search with the present stations fixed. A new station only
helps points that are nearer to it than to any present one, so each incident point
keeps the candidates within its present distance, measured once. Every step then
sums, in one pass over these points, what each candidate would save, and the search
exchanges one new station at a time until no exchange lowers the total distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.codes import is_located
from blotter.functions.geodesic import MEAN_RADIUS_KM, PRUNE_FACTOR, haversine_km, with_geodesic_km
from blotter.operators.spatial import nearest_site, on_earth
from blotter.session import stored

NEW_STATIONS = 3
GRID_DECIMALS = 2
# An exchange must lower the total distance by more than this share.
LEAST_GAIN = 5e-7
# Where there is no station yet, everything is as far away as it can be.
FARTHEST_KM = 20_004.0

Place = tuple[float, float]


def _grid(c: str) -> Column:
    return F.round(c, GRID_DECIMALS)


def helpful_candidates(curated: DataFrame, stations: DataFrame) -> DataFrame:
    """Each located point with its incidents ``n``, its distance ``km`` to the nearest
    station, and ``near``: the candidates closer than that, with their distances.

    Candidates are the points rounded to the grid. Which of them may help is settled
    between grid cells first, so the comparison grows with the area covered and not
    with the number of incidents.
    """
    points = curated.where(is_located() & on_earth()).groupBy("lat", "lon").agg(F.count("*").alias("n"))
    points = nearest_site(points, stations, keep=(), distance="km").drop("fid")
    points = points.select("lat", "lon", "n", F.coalesce("km", F.lit(FARTHEST_KM)).alias("km"), _grid("lat").alias("y"), _grid("lon").alias("x"))
    points = stored(points, "demand-points")

    off_grid = haversine_km("lat", "lon", "y", "x")
    cells = stored(points.groupBy("y", "x").agg(F.max(F.col("km") * PRUNE_FACTOR + off_grid * PRUNE_FACTOR).alias("reach")), "demand-cells")
    candidates = cells.select(F.col("y").alias("lat"), F.col("x").alias("lon"))
    apart = haversine_km("y", "x", "lat", "lon")
    helpful = cells.crossJoin(candidates).where(apart <= F.col("reach") * PRUNE_FACTOR)
    helpful = helpful.groupBy("y", "x").agg(F.collect_list(F.struct("lat", "lon")).alias("places"))

    pairs = points.join(helpful, ["y", "x"]).select("lat", "lon", "n", "km", F.explode("places").alias("place"))
    measured = with_geodesic_km(pairs, "lat", "lon", "place.lat", "place.lon", out="away")
    near = F.when(F.col("away") < F.col("km"), F.struct("place", "away"))
    return measured.groupBy("lat", "lon", "n", "km").agg(F.collect_list(near).alias("near"))


def _chosen_near(chosen: list[Place]) -> Column:
    """The chosen candidates that help a point, the nearest first."""
    places = F.array(*(F.struct(F.lit(lat).alias("lat"), F.lit(lon).alias("lon")) for lat, lon in chosen))
    helps = (lambda s: F.array_contains(places, s["place"])) if chosen else (lambda s: F.lit(False))
    return F.array_sort(F.transform(F.filter("near", helps), lambda s: F.struct(s["away"].alias("away"), s["place"].alias("place"))))


def _best_additions(points: DataFrame, choices: list[list[Place]]) -> list[tuple[float, Place | None]]:
    """For each list of chosen stations, the total distance once the candidate that
    lowers it most is added, and that candidate."""
    left = [F.coalesce(F.get(_chosen_near(c), F.lit(0))["away"], "km").alias(f"left_{i}") for i, c in enumerate(choices)]
    rest = points.select("n", "near", *left)
    weighted = lambda km: F.sum(F.col("n") * km)
    totals = rest.agg(*(F.coalesce(weighted(F.col(f"left_{i}")), F.lit(0.0)) for i in range(len(choices)))).first()
    saved = [weighted(F.greatest(F.lit(0.0), F.col(f"left_{i}") - F.col("s.away"))).alias(f"saved_{i}") for i in range(len(choices))]
    sums = rest.select("*", F.explode("near").alias("s")).groupBy("s.place").agg(*saved)
    # Of equal savings, the lower latitude and then longitude comes first.
    best = sums.agg(*(F.min(F.struct((-F.col(f"saved_{i}")).alias("change"), "place")) for i in range(len(choices)))).first()
    return [(total + b["change"], tuple(b["place"])) if b else (total, None) for total, b in zip(totals, best)]


def choose_places(points: DataFrame, k: int) -> list[Place]:
    """``k`` candidates (all, if fewer) such that no exchange of one for another lowers
    the total distance by more than ``LEAST_GAIN`` of it."""
    chosen, total = [], 0.0
    for _ in range(k):
        total, place = _best_additions(points, [chosen])[0]
        if place is None or place in chosen:
            break
        chosen.append(place)
    while len(chosen) == k:
        others = [chosen[:i] + chosen[i + 1 :] for i in range(k)]
        found = _best_additions(points, others)
        i = min(range(k), key=lambda i: found[i][0])
        if found[i][0] >= total * (1 - LEAST_GAIN):
            return sorted(chosen)
        total, chosen = found[i][0], [*others[i], found[i][1]]
    # Too few candidates save anything; any others will do.
    spare = points.select(_grid("lat"), _grid("lon")).distinct().orderBy(_grid("lat"), _grid("lon")).limit(2 * k).collect()
    return sorted(chosen + [p for p in map(tuple, spare) if p not in chosen][: k - len(chosen)])


def place_new_stations(curated: DataFrame, stations: DataFrame, k: int = NEW_STATIONS) -> DataFrame:
    """Places for ``k`` new stations: ``lat``, ``lon``, the ``incidents`` nearest to
    each (ties to present stations, then to the lower latitude and longitude), and the
    mean distance of all incidents to their nearest station without and with the new
    ones. Without located incidents there are none.
    """
    points = stored(helpful_candidates(curated, stations), "demand")
    chosen = choose_places(points, k)
    nearest = points.select("n", "km", F.get(_chosen_near(chosen), F.lit(0)).alias("new"))
    mean = lambda km: F.sum(F.col("n") * km) / F.sum("n")
    means = nearest.agg(mean(F.col("km")).alias("mean_km_before"), mean(F.coalesce("new.away", "km")).alias("mean_km_after"))
    served = nearest.where("new is not null").groupBy("new.place.lat", "new.place.lon").agg(F.sum("n").alias("incidents"))
    places = curated.sparkSession.createDataFrame(chosen, "lat double, lon double")
    return places.join(served, ["lat", "lon"], "left").crossJoin(means).select(
        "lat", "lon", F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"), "mean_km_before", "mean_km_after"
    )
