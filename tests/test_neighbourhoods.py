"""Reports on neighbouring points against brute force over all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from blotter import jobs
from blotter.operators.spatial import near_pairs
from blotter.plans import neighbourhoods
from blotter.sources.tables import IncidentTables
from tests.geodesy import vincenty_km


@pytest.fixture(scope="module")
def located(spark, sf0001) -> pd.DataFrame:
    rows = IncidentTables(spark, sf0001).curated().toPandas()
    return rows[rows.lat.notna() & rows.lon.notna() & (rows.lat != 0) & (rows.lon != 0)]


def _all_km(a: pd.DataFrame, lat: pd.Series, lon: pd.Series) -> np.ndarray:
    return vincenty_km(a.lat.values[:, None], a.lon.values[:, None], lat.values[None, :], lon.values[None, :])


def test_every_point_takes_its_nearest_zip(spark, sf0001, located):
    got = jobs.geocode_every_point(spark, sf0001).toPandas().sort_values(["lat", "lon"], ignore_index=True)
    want = located.groupby(["lat", "lon"]).size().reset_index(name="incidents")
    codes = IncidentTables(spark, sf0001).geocodes().toPandas().sort_values("zipcode")
    km = _all_km(want, codes.lat, codes.lon)
    own = (want.lat.values[:, None] == codes.lat.values) & (want.lon.values[:, None] == codes.lon.values)
    least = np.where(own.any(1), 0.0, km.min(1))
    closest = np.where(own.any(1)[:, None], own, km <= km.min(1)[:, None] + 1e-6)
    assert (got[["lat", "lon", "incidents"]].values == want.values).all()
    assert (got.zipcode == codes.zipcode.values[closest.argmax(1)]).all()
    assert np.allclose(got.distance_km, least, atol=1e-8)
    assert ((got.distance_km == 0) == own.any(1)).all() and not own.any(1).all()


def test_best_station_of_each_district(spark, sf0001, located):
    got = jobs.best_station_per_district(spark, sf0001).toPandas().set_index("rpt_dist_no")
    sites = IncidentTables(spark, sf0001).stations().toPandas().sort_values("fid", ignore_index=True)
    km = pd.DataFrame(_all_km(located, sites.y, sites.x), index=located.rpt_dist_no)
    means = km.groupby(level=0).mean()
    best = (means.le(means.min(axis=1) + 1e-6, axis=0)).values.argmax(1)
    got = got.loc[means.index]
    assert (got.best_fid.values == sites.fid.values[best]).all()
    assert (got.best_division.values == sites.division.values[best]).all()
    assert np.allclose(got.best_mean_km, means.min(axis=1), atol=1e-6)
    assert (got.incidents.values == km.groupby(level=0).size().values).all()
    assigned = located.area.astype(int).values[:, None] == sites.prec.values
    current = pd.Series(np.where(assigned.any(1), km.values[np.arange(len(km)), assigned.argmax(1)], np.nan), index=km.index)
    assert np.allclose(got.current_mean_km.astype(float), current.groupby(level=0).mean(), atol=1e-8, equal_nan=True)


def _burglaries(spark, rows):
    """Made-up curated rows: number, crime code, date, latitude, longitude."""
    frame = spark.createDataFrame(rows, "dr_no string, crm_cd string, date string, lat double, lon double")
    return frame.selectExpr("dr_no", "crm_cd", "cast(date as date) as date_occ", "lat", "lon")


def test_near_repeats_equal_all_pairs(spark):
    draw = np.random.default_rng(5)
    days = pd.Timestamp("2019-12-20") + pd.to_timedelta(draw.integers(0, 90, 300), "D")
    lat, lon = 34 + draw.integers(0, 12, 300) * 0.0004, -118.2 + draw.integers(0, 12, 300) * 0.0005
    rows = [(str(i), "310", str(d.date()), float(y), float(x)) for i, (d, y, x) in enumerate(zip(days, lat, lon))]
    later = [("0", "310", "2021-01-01", 34.0, -118.2)]  # the same report, amended
    odd = [(None, "310", "2020-01-01", 34.0, -118.2), ("a", "510", "2020-01-01", 34.0, -118.2), ("b", "310", None, 34.0, -118.2), ("c", "310", "2020-01-01", 0.0, 0.0), ("d", "310", "2020-01-01", None, 1.0)]
    got = neighbourhoods.near_repeat_burglaries(_burglaries(spark, rows + later + odd)).toPandas()

    a, b = np.triu_indices(300, 1)
    metres, apart = vincenty_km(lat[a], lon[a], lat[b], lon[b]) * 1000, np.abs((days[a] - days[b]).days)
    metres[(lat[a] == lat[b]) & (lon[a] == lon[b])] = 0
    assert list(zip(got.max_m, got.max_days)) == [(m, d) for m in (0, 100, 200) for d in (7, 14, 21, 28)]
    for row in got.itertuples():
        near = metres == 0 if row.max_m == 0 else (metres > row.max_m - 100) & (metres <= row.max_m)
        soon = (apart <= row.max_days) & (apart > (row.max_days - 7 if row.max_days > 7 else -1))
        assert row.pairs == (near & soon).sum() > 0
        assert np.isclose(row.expected, near.sum() * soon.sum() / len(a))
        assert np.isclose(row.ratio, row.pairs / row.expected)


def test_near_repeats_without_burglaries(spark):
    got = neighbourhoods.near_repeat_burglaries(_burglaries(spark, [("1", "510", "2020-01-01", 34.0, -118.2)])).collect()
    assert len(got) == 12 and {(r.pairs, r.expected, r.ratio) for r in got} == {(0, 0.0, None)}


def test_firearm_hotspots_equal_a_search_over_all_blocks(spark):
    draw = np.random.default_rng(8)
    rows = pd.DataFrame({"dr_no": draw.integers(0, 240, 260).astype(str), "weapon_used_cd": "101"})  # made-up incidents
    rows["lat"], rows["lon"] = 34 + draw.integers(0, 60, 260) * 0.0005, -118.2 + draw.integers(0, 60, 260) * 0.0006
    odd = pd.DataFrame({"dr_no": [None, "x", "y"], "weapon_used_cd": ["101", "200", None], "lat": 34.01, "lon": -118.19})
    got = neighbourhoods.firearm_hotspots(spark.createDataFrame(pd.concat([rows, odd]))).toPandas()
    blocks = rows.groupby(["lat", "lon"]).dr_no.nunique().reset_index(name="n")
    near = _all_km(blocks, blocks.lat, blocks.lon) <= 0.25
    around = near @ blocks.n.values
    dense = (around >= 5) & (around >= 0.001 * blocks.n.sum())
    want, left = [], set(np.flatnonzero(dense))
    while left:
        group = open_blocks = {left.pop()}
        while open_blocks:
            open_blocks = {j for i in open_blocks for j in np.flatnonzero(near[i] & dense)} - group
            group = group | open_blocks
        left -= group
        own = blocks.loc[sorted(group)].sort_values(["n", "lat", "lon"], ascending=[False, True, True])
        want.append((own.lat.iloc[0], own.lon.iloc[0], len(own), own.n.sum()))
    assert sorted(got.itertuples(index=False, name=None)) == sorted(want) and len(want) > 2


def test_near_pairs_are_found_where_they_are_counted(spark):
    """Dense places have far more pairs than points, so pairs must not be shuffled."""
    points = spark.range(400).selectExpr("34 + id % 20 * 0.0003 as lat", "-118.2 + floor(id / 20) * 0.0003 as lon", "id % 2 as kind")
    others = points.selectExpr("lat as y", "lon as x", "kind")
    pairs = near_pairs(points, others, 0.2, on=["kind"])
    found = pairs.toPandas()
    rows = points.toPandas()
    km = _all_km(rows, rows.lat, rows.lon)
    assert len(found) == ((km <= 0.2) & (rows.kind.values[:, None] == rows.kind.values)).sum() > 4000
    assert np.allclose(found.distance, vincenty_km(found.lat, found.lon, found.y, found.x), atol=1e-8)
    counted = pairs.groupBy("kind").count()
    counted.collect()
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Exchange")[0].count("HashAggregate") >= 1 and "partial_count" in plan.split("Join")[0]
