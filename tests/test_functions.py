"""Column functions: dates, clock parts, codes, money and geodesic distance."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from blotter.functions import (
    area_number,
    day_part,
    geodesic_km,
    integer_text,
    is_arrest,
    is_firearm,
    is_located,
    money_amount,
    parse_date_text,
    split_codes,
)
from blotter.functions.geodesic import with_geodesic_km
from blotter.operators.lookups import join_on_point

# Known distances in km on WGS-84 (coincident, city scale, equator,
# meridian, across the antimeridian, to the pole).
VECTORS = [
    ((34.0, -118.0, 34.0, -118.0), 0.0),
    ((34.0, -118.3, 34.1, -118.2), 14.432226),
    ((0.0, 0.0, 0.0, 1.0), 111.319491),
    ((0.0, 0.0, 1.0, 0.0), 110.574389),
    ((0.0, 179.5, 0.0, -179.5), 111.319491),
    ((0.0, 0.0, 90.0, 0.0), 10001.965729),
]


def test_parse_date_text(spark):
    rows = [("01/08/2020 12:00:00 AM",), ("1/8/2020 12:00:00 AM",), ("02/30/2020 12:00:00 AM",),
            ("junk",), ("",), (None,), ("12/31/2019 11:59:59 PM",)]
    df = spark.createDataFrame(rows, "s string")
    out = [r.d for r in df.select(parse_date_text("s").alias("d")).collect()]
    assert [str(d) if d else None for d in out] == ["2020-01-08", None, None, None, None, None, "2019-12-31"]


def test_day_part_bounds(spark):
    cases = {
        "0000": "midnight", "0459": "midnight", "2100": "midnight", "2359": "midnight",
        "0500": "morning", "1159": "morning", "0975": "morning", "930": "morning",
        "1200": "afternoon", "1659": "afternoon", "1700": "night", "2059": "night",
        "0475": "NA", "1175": "NA", "2400": "NA", "abc": "NA", "12:30": "NA", "+930": "morning",
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.p for r in df.select("t", day_part("t").alias("p")).collect()}
    assert got.pop(None) == "NA"
    assert got == cases


def test_integer_text_and_area(spark):
    df = spark.createDataFrame([("01",), ("1",), ("x1",), ("",), (None,), (" 1",)], "a string")
    got = [r.n for r in df.select(area_number("a").alias("n")).collect()]
    assert got == [1, 1, None, None, None, None]
    assert spark.range(1).select(integer_text(F.lit("-12")).alias("v")).first().v == -12


def test_money_amount(spark):
    rows = [("$52,806",), ("$950",), ("$1,234,567",), ("52,806",), ("---",), (None,)]
    df = spark.createDataFrame(rows, "m string")
    got = [None if r.v is None else float(r.v) for r in df.select(money_amount("m").alias("v")).collect()]
    assert got == [52806.0, 950.0, 1234567.0, 52806.0, None, None]


def test_code_predicates(spark):
    df = spark.createDataFrame(
        [("101", " aa ", 34.0, -118.0, "0100 0200  0100"), ("410", "IC", 0.0, -118.0, None),
         (None, "ja", None, 1.0, "  ")],
        "w string, s string, lat double, lon double, m string",
    )
    got = df.select(is_firearm("w").alias("f"), is_arrest("s").alias("a"),
                    is_located("lat", "lon").alias("l"), split_codes("m").alias("c")).collect()
    assert [(r.f, r.a, r.l, r.c) for r in got] == [
        (True, True, True, ["0100", "0200", "0100"]),
        (False, False, False, []),
        (False, True, False, []),
    ]


@pytest.mark.parametrize("compiled", [True, False])
def test_geodesic_vectors(spark, compiled):
    rows = [v[0] for v in VECTORS]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    if compiled:
        out = with_geodesic_km(df, "a", "b", "c", "d", "g").collect()
    else:
        out = df.select("*", geodesic_km("a", "b", "c", "d").alias("g")).collect()
    for row, (_, km) in zip(out, VECTORS):
        assert math.isclose(row.g, km, abs_tol=1e-6), (row, km)


def test_geodesic_invalid_inputs(spark):
    # Latitude beyond 90, NaN, NULL and a nearly antipodal pair give NULL.
    rows = [(91.0, 0.0, 0.0, 0.0), (float("nan"), 0.0, 0.0, 0.0), (None, 1.0, 1.0, 1.0), (0.0, 0.0, 0.5, 179.7)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    assert [r.g for r in with_geodesic_km(df, "a", "b", "c", "d", "g").collect()] == [None] * 4


def test_geodesic_symmetric_and_filterable(spark):
    df = spark.createDataFrame([(34.05, -118.25, 33.9, -118.4)], "a double, b double, c double, d double")
    there = with_geodesic_km(df, "a", "b", "c", "d", "g").first().g
    back = with_geodesic_km(df, "c", "d", "a", "b", "g").first().g
    assert math.isclose(there, back, rel_tol=1e-12)
    # A filter on the distance must plan quickly and keep the row.
    assert with_geodesic_km(df, "a", "b", "c", "d", "g").where(F.col("g") > 1).count() == 1


def test_join_on_point_keeps_withheld_matches(spark):
    rows = spark.createDataFrame(
        [(i, lat, lon) for i in range(9) for lat, lon in ((0.0, 0.0), (34.0, 0.0), (34.0, -118.0), (None, 1.0))],
        "id int, lat double, lon double",
    )
    places = spark.createDataFrame(
        [(0.0, 0.0, "a"), (0.0, 0.0, "b"), (34.0, -118.0, "c"), (None, 1.0, "d")], "lat double, lon double, zip string"
    )
    plain = rows.join(places, ["lat", "lon"])
    got = join_on_point(rows, places)
    assert got.columns == plain.columns
    assert sorted(got.collect()) == sorted(plain.collect()) and got.count() == 27
    assert join_on_point(rows, places, "left_semi").count() == 18
