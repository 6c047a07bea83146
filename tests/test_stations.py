"""Station distances against a brute-force NumPy calculation over all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from blotter import jobs
from blotter.operators import spatial
from blotter.plans.stations import station_catchment_comparison
from blotter.sources.tables import IncidentTables
from tests.geodesy import vincenty_km


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    t = IncidentTables(spark, sf0001)
    cur = t.curated().toPandas()
    st = t.stations().toPandas().sort_values("fid").reset_index(drop=True)
    located = cur[(cur.lat.notna()) & (cur.lon.notna()) & (cur.lat != 0) & (cur.lon != 0)].copy()
    return located, st


def _area_int(s: pd.Series) -> pd.Series:
    ok = s.fillna("").str.fullmatch(r"[+-]?[0-9]+")
    return pd.to_numeric(s.where(ok), errors="coerce")


def _brute_nearest(located: pd.DataFrame, st: pd.DataFrame) -> pd.DataFrame:
    d = vincenty_km(
        located.lat.values[:, None], located.lon.values[:, None], st.y.values[None, :], st.x.values[None, :]
    )
    # Stations are sorted by fid, so argmin breaks ties to the lower fid.
    idx = np.argmin(d, axis=1)
    out = located.copy()
    out["fid"] = st.fid.values[idx]
    out["division"] = st.division.values[idx]
    out["distance"] = d[np.arange(len(located)), idx]
    return out


def test_nearest_station_per_incident(spark, sf0001, tables):
    located, st = tables
    got = jobs.nearest_station_per_incident(spark, sf0001).toPandas()
    want = _brute_nearest(located, st)
    assert len(got) == len(want)
    key = ["dr_no", "lat", "lon", "fid"]
    g = got.sort_values(key + ["distance"], na_position="first").reset_index(drop=True)
    w = want[key + ["division", "distance"]].sort_values(key + ["distance"], na_position="first").reset_index(drop=True)
    assert (g.fid.values == w.fid.values).all()
    assert np.allclose(g.distance.values, w.distance.values, atol=1e-9)


def test_assigned_distance(spark, sf0001, tables):
    located, st = tables
    got = jobs.incident_assigned_distance(spark, sf0001).toPandas()
    rows = located.assign(prec=_area_int(located.area)).merge(st, on="prec")
    want = vincenty_km(rows.lat, rows.lon, rows.y, rows.x)
    assert len(got) == len(rows)
    assert np.allclose(np.sort(got.distance.values), np.sort(want), atol=1e-9)


def test_every_pair_with_its_distance(spark, sf0001, tables):
    located, st = tables
    got = jobs.incident_station_pairs(spark, sf0001).toPandas()
    want = located[["dr_no", "lat", "lon"]].merge(st[["fid", "y", "x"]], how="cross")
    want["distance"] = vincenty_km(want.lat, want.lon, want.y, want.x)
    key = ["fid", "lat", "lon", "dr_no"]
    g, w = (rows.fillna({"dr_no": ""}).sort_values(key, ignore_index=True) for rows in (got, want))
    assert (g[key] == w[key]).all(axis=None) and np.allclose(g.distance, w.distance, atol=1e-9)


def _metres(km: pd.Series) -> np.ndarray:
    """Rounded to metres, halves up."""
    return np.floor(km * 1000 + 0.5) / 1000


def test_yearly_reports_match_brute_force(spark, sf0001, tables):
    located, st = tables
    fire = located[located.weapon_used_cd.fillna("").str.startswith("1") & located.date_rptd.notna()].copy()
    fire["year"] = pd.to_datetime(fire.date_rptd).dt.year
    # Assigned: own area's station.
    a = fire.assign(prec=_area_int(fire.area)).merge(st, on="prec")
    a["distance"] = vincenty_km(a.lat, a.lon, a.y, a.x)
    want_a = a.groupby("year").agg(distance=("distance", "mean"), crime_total=("dr_no", "count"))
    got_a = jobs.assigned_station_by_year(spark, sf0001).toPandas().set_index("year")
    assert list(got_a.index) == sorted(want_a.index)
    assert np.allclose(got_a.distance, _metres(want_a.distance), atol=1e-9)
    assert (got_a.crime_total.values == want_a.crime_total.values).all()
    # Nearest: one row per number (NULL numbers as one), smallest distance, fid, year.
    n = _brute_nearest(fire, st)
    n["key"] = n.dr_no.fillna("\0")
    n = n.sort_values(["key", "distance", "fid", "year"]).drop_duplicates("key")
    want_n = n.groupby("year").agg(distance=("distance", "mean"), crime_total=("dr_no", "count"))
    got_n = jobs.nearest_station_by_year(spark, sf0001).toPandas().set_index("year")
    assert list(got_n.index) == sorted(want_n.index)
    assert np.allclose(got_n.distance, _metres(want_n.distance), atol=1e-9)
    assert (got_n.crime_total.values == want_n.crime_total.values).all()
    # Law: nearest never farther than assigned on average per year.
    common = got_a.index.intersection(got_n.index)
    assert (got_n.loc[common].distance <= got_a.loc[common].distance + 1e-3).all()


def test_near_stations_and_catchment(spark, sf0001, tables):
    located, st = tables
    d = vincenty_km(located.lat.values[:, None], located.lon.values[:, None], st.y.values[None, :], st.x.values[None, :])
    within = (d <= 1.0).sum(axis=0)
    got = jobs.incidents_near_stations(spark, sf0001).toPandas().set_index("fid").loc[st.fid]
    assert (got.incidents.values == within).all()
    cat = jobs.station_catchment_comparison(spark, sf0001).toPandas().set_index("fid").loc[st.fid]
    nearest = _brute_nearest(located, st)
    counts = nearest.groupby("fid").size().reindex(st.fid, fill_value=0)
    assert (cat.nearest_incidents.values == counts.values).all()
    own = located.assign(prec=_area_int(located.area)).merge(st, on="prec")
    own["distance"] = vincenty_km(own.lat, own.lon, own.y, own.x)
    assert (cat.assigned_incidents.values == own.groupby("fid").size().reindex(st.fid, fill_value=0).values).all()
    for name, rows in (("nearest_mean_km", nearest), ("assigned_mean_km", own)):
        want = rows.groupby("fid").distance.mean().reindex(st.fid)
        assert np.allclose(cat[name].values.astype(float), want.values, atol=1e-9, equal_nan=True)


def test_rows_without_distances_stay_assigned(spark):
    """Made-up incidents of area 1, one of them at an impossible latitude."""
    curated = spark.createDataFrame([("01", 34.0, -118.2), ("1", 95.0, -118.2)], "area string, lat double, lon double")
    stations = spark.createDataFrame([(-118.2, 34.0, 7, "D", "A ST", 1)], "x double, y double, fid long, division string, location string, prec long")
    row = station_catchment_comparison(curated, stations).first()
    assert (row.assigned_incidents, row.nearest_incidents, row.assigned_mean_km) == (2, 1, 0.0)


def test_divisions_match_brute_force(spark, sf0001, tables):
    located, st = tables
    fire = located[located.weapon_used_cd.fillna("").str.startswith("1") & located.date_rptd.notna()].copy()
    own = fire.assign(prec=_area_int(fire.area)).merge(st, on="prec")
    own["distance"] = vincenty_km(own.lat, own.lon, own.y, own.x)
    fire["year"] = pd.to_datetime(fire.date_rptd).dt.year
    near = _brute_nearest(fire, st)
    near["key"] = near.dr_no.fillna("\0")
    near = near.sort_values(["key", "distance", "fid", "year"]).drop_duplicates("key")
    for rows, report in ((own, jobs.assigned_station_by_division), (near, jobs.nearest_station_by_division)):
        want = rows.groupby("division").agg(distance=("distance", "mean"), n=("dr_no", "count"))
        got = report(spark, sf0001).toPandas().set_index("division").loc[want.index]
        assert np.allclose(got.distance, np.floor(want.distance * 1000 + 0.5) / 1000, atol=1e-9)
        assert (got.crime_total == want.n).all()


def test_nearest_site_with_any_number_of_sites(spark, monkeypatch):
    """Cells give the same sites as comparing all, also for far and unusable points."""
    rng = np.random.default_rng(5)
    places = pd.DataFrame({"fid": range(300), "y": rng.uniform(33.9, 34.1, 300), "x": rng.uniform(-118.3, -118, 300)})
    places["division"] = "d" + places.fid.astype(str)
    sites = spark.createDataFrame(places)
    rows = [(float(a), float(b)) for a, b in zip(rng.uniform(33.8, 34.2, 50), rng.uniform(-118.4, -117.9, 50))]
    rows += [(-34.0, 62.0), (34.0, -118.1), (34.0, -118.1), (None, 1.0), (float("nan"), 1.0), (91.0, 1.0)]
    points = spark.createDataFrame(rows, "lat double, lon double")
    few = sorted(map(str, spatial.nearest_site(points, sites).select("lat", "lon", "fid", F.round("distance", 9)).collect()))
    monkeypatch.setattr(spatial, "BROADCAST_SITES", 0)
    many = sorted(map(str, spatial.nearest_site(points, sites).select("lat", "lon", "fid", F.round("distance", 9)).collect()))
    assert few == many and len(many) == len(rows)
    none = spatial.nearest_site(points, sites.limit(0)).collect()
    assert len(none) == len(rows) and all(r.fid is None for r in none)


def test_assignment_mismatch(spark, sf0001, tables):
    located, st = tables
    rows = located.assign(area_n=_area_int(located.area))
    rows = rows[rows.area_n.notna()]
    nearest = _brute_nearest(rows, st).merge(st[["fid", "prec"]], on="fid")
    want = nearest.assign(mis=nearest.prec != nearest.area_n).groupby("area_n").agg(
        incidents=("mis", "size"), mismatched=("mis", "sum")
    )
    got = jobs.station_assignment_mismatch(spark, sf0001).toPandas().set_index("area").sort_index()
    assert (got.incidents.values == want.incidents.values).all()
    assert (got.mismatched.values == want.mismatched.values).all()
