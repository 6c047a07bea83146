"""New stations: no exchange of one improves them, by distances between all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from blotter.plans.new_stations import place_new_stations
from blotter.sources.tables import IncidentTables
from tests.geodesy import vincenty_km


def _km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return vincenty_km(a[:, None, 0], a[:, None, 1], b[None, :, 0], b[None, :, 1])


def _check(curated, stations, k: int = 3) -> pd.DataFrame:
    got = place_new_stations(curated, stations, k).toPandas().sort_values(["lat", "lon"], ignore_index=True)
    rows = curated.select("lat", "lon").toPandas().dropna()
    points = rows[(rows.lat != 0) & (rows.lon != 0) & (rows.lat.abs() <= 90)].values
    candidates = np.unique(np.sign(points) * np.floor(np.abs(points) * 100 + 0.5 + 1e-9) / 100, axis=0)
    old = _km(points, stations.select("y", "x").toPandas().values).min(1)
    new = _km(points, candidates)
    chosen = [int(np.flatnonzero(np.isclose(candidates, place).all(1))[0]) for place in got[["lat", "lon"]].values]
    assert len(set(chosen)) == min(k, len(candidates))

    total = np.minimum(old, new[:, chosen].min(1)).sum()
    for i in range(len(chosen)):
        others = np.minimum(old, new[:, chosen[:i] + chosen[i + 1 :]].min(1, initial=np.inf))
        assert np.minimum(others[:, None], new).sum(0).min() >= total * (1 - 1e-6)
    nearest = np.where(old <= new[:, chosen].min(1), -1, new[:, chosen].argmin(1))
    assert list(got.incidents) == [(nearest == i).sum() for i in range(len(chosen))]
    assert np.allclose(got.mean_km_before, old.mean()) and np.allclose(got.mean_km_after, total / len(points))
    return got


def test_no_exchange_helps(spark, sf0001):
    t = IncidentTables(spark, sf0001)
    got = _check(t.curated(), t.stations())
    assert (got.mean_km_after < got.mean_km_before).all()


@pytest.mark.parametrize("n", [0, 1, 2, 40])
def test_small_tables(spark, n):
    """Made-up incidents around one station; few of them give few candidates."""
    draw = np.random.default_rng(n)
    rows = [(34 + float(y) / 10_000, -118.2 + float(x) / 10_000) for y, x in draw.integers(0, 3000, (n, 2))]
    curated = spark.createDataFrame(rows + [(0.0, 0.0), (None, 1.0), (95.0, 1.0)], "lat double, lon double")
    stations = spark.createDataFrame([(-118.2, 34.0, 1)], "x double, y double, fid long")
    if n:
        _check(curated, stations)
    else:
        assert place_new_stations(curated, stations).count() == 0
