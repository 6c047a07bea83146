"""Reports without SQL checks, against direct calculations on small inputs."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from blotter import jobs
from blotter.operators.spatial import nearest_site
from blotter.plans import codes, estimates, income, stations
from blotter.sources.tables import IncidentTables


def test_victim_age_by_descent(spark):
    rows = [("H", 30), ("H", 40), ("H", 0), ("H", -1), ("W", 20), (None, 50), ("W", None)]
    cur = spark.createDataFrame(rows, "vict_descent string, vict_age int")
    got = {r.vict_descent: (r.victims, r.mean_age, r.median_age) for r in codes.victim_age_by_descent(cur).collect()}
    assert got == {"H": (2, 35.0, 35.0), "W": (1, 20.0, 20.0)}


def test_zip_coverage_gaps(spark):
    geo = spark.createDataFrame([(1.0, 1.0, "90001"), (2.0, 2.0, "90002"), (3.0, 3.0, "90002")], "lat double, lon double, zipcode string")
    inc = spark.createDataFrame([("90002", "a", "$1"), ("90003", "b", "$2"), ("90003", "b", "$2")], "zip string, community string, estimated_median_income string")
    got = sorted((r.zip, r.gap) for r in income.zip_coverage_gaps(geo, inc).collect())
    assert got == [("90001", "no_income"), ("90003", "no_points")]


def test_money_amounts(spark):
    texts = {"$52,806": 52806, "$950": 950, "52,806": 52806, "7.5": 7.5, "---": None, "-5": None, "12.345": None, "1e3": None, " 7 ": None, "5\n": None, "": None, None: None}
    rows = spark.createDataFrame([("z", "c", t) for t in texts], "zip string, community string, estimated_median_income string")
    assert {r.estimated_median_income: r.income if r.income is None else float(r.income) for r in income.zip_income_amounts(rows).collect()} == texts


def test_top_blocks_per_area(spark):
    rows = [("01", 1.0, 2.0)] * 3 + [("1", 1.0, 1.0)] * 3 + [("1", 0.0, 1.0), ("x", 1.0, 1.0), ("2", 5.0, 5.0)]
    top = stations.top_blocks_per_area(spark.createDataFrame(rows, "area string, lat double, lon double"), n=1).collect()
    assert sorted(map(tuple, top)) == [(1, 1, 1.0, 1.0, 3), (2, 1, 5.0, 5.0, 1)]


def test_nearest_without_sites_or_coordinates(spark):
    points = spark.createDataFrame([(1.0, 1.0), (None, 1.0)], "lat double, lon double")
    sites = spark.createDataFrame([(1.0, 1.5, 7, "d")], "x double, y double, fid long, division string")
    assert [r.fid for r in nearest_site(points, sites).orderBy("lat").collect()] == [None, 7]
    assert [r.fid for r in nearest_site(points, sites.limit(0)).collect()] == [None, None]


def test_income_extremes_overlap_and_ties(spark):
    # Three candidates and k = 3: every ZIP is on both sides; ties go to the lower ZIP.
    geo = spark.createDataFrame([(1.0, 1.0, "b"), (2.0, 2.0, "a"), (3.0, 3.0, "c")], "lat double, lon double, zipcode string")
    inc = spark.createDataFrame([("a", "x", "$10"), ("b", "x", "$10"), ("c", "x", "---"), ("c", "x", "$5"), ("d", "x", "$1")],
                                "zip string, community string, estimated_median_income string")
    got = sorted((r.side, r.position, r.zip) for r in income.income_extreme_zips(geo, inc).collect())
    assert got == [("poorest", 1, "c"), ("poorest", 2, "a"), ("poorest", 3, "b"),
                   ("richest", 1, "a"), ("richest", 2, "b"), ("richest", 3, "c")]


def test_approx_distinct_reports_by_month(spark, sf001):
    cur = IncidentTables(spark, sf001).curated().toPandas()
    cur = cur[cur.date_rptd.notna() & cur.dr_no.notna()]
    d = pd.to_datetime(cur.date_rptd)
    exact = cur.assign(year=d.dt.year, month=d.dt.month).groupby(["year", "month"]).dr_no.nunique()
    got = {(r.year, r.month): r.reports for r in jobs.approx_distinct_reports_by_month(spark, sf001).collect()}
    assert set(got) == set(exact.index)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_nearest_quantiles_rank_bound(spark, sf0001):
    near = jobs.nearest_station_per_incident(spark, sf0001)
    pdf = near.toPandas()
    for r in estimates.approx_nearest_distance_quantiles(near).collect():
        ds = sorted(pdf[pdf.division == r.division].distance)
        n = len(ds)
        assert r.incidents == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(ds) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_export_line_format(spark, sf0001):
    lines = [r.line for r in jobs.export_incidents_text(spark, sf0001).collect()]
    cur = IncidentTables(spark, sf0001).curated()
    assert len(lines) == cur.count()
    fields = lines[0].split("++")
    assert len(fields) == 28
    dates = [f for f in fields[26:] if f]
    assert all(dt.date.fromisoformat(f) for f in dates)
    assert all("." in f for f in fields[24:26] if f)
