"""Calendar reports against their SQL, and ordering and tie rules."""

from __future__ import annotations

import datetime as dt

import pytest

from blotter import jobs
from blotter.plans import calendar
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    ("busiest_months", calendar.BUSIEST_MONTHS_SQL),
    ("busiest_months_by_number", calendar.BUSIEST_MONTHS_BY_NUMBER_SQL),
    ("busiest_months_by_occurrence", calendar.BUSIEST_MONTHS_BY_OCCURRENCE_SQL),
    ("busiest_months_by_area", calendar.BUSIEST_MONTHS_BY_AREA_SQL),
    ("monthly_incident_counts", calendar.MONTHLY_INCIDENT_COUNTS_SQL),
    ("monthly_counts_by_area", calendar.MONTHLY_COUNTS_BY_AREA_SQL),
    ("crime_part_mix_by_year", calendar.CRIME_PART_MIX_BY_YEAR_SQL),
    ("report_delay_by_year", calendar.REPORT_DELAY_BY_YEAR_SQL),
    ("late_reports", calendar.LATE_REPORTS_SQL),
    ("rolling_28_day_counts_by_area", calendar.ROLLING_28_DAY_COUNTS_BY_AREA_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    cols, expected = duckdb_rows(sf001, sql)
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)


def test_busiest_months_order_and_ties(spark):
    # Four months with equal totals: the earliest three win.
    rows = [(dt.date(2020, m, 1), "x") for m in (1, 2, 3, 4) for _ in range(2)]
    rows += [(None, "n")]
    curated = spark.createDataFrame(rows, "date_rptd date, dr_no string")
    out = calendar.busiest_months(curated).collect()
    assert [(r.year, r.month, r.crime_total, r.rank) for r in out] == [
        (2020, 1, 2, 1),
        (2020, 2, 2, 2),
        (2020, 3, 2, 3),
    ]


def test_busiest_months_by_number_counts_numbered_rows(spark):
    rows = [(dt.date(2021, 5, 2), None), (dt.date(2021, 5, 3), None), (dt.date(2021, 6, 1), "1")]
    curated = spark.createDataFrame(rows, "date_rptd date, dr_no string")
    out = calendar.busiest_months_by_number(curated).collect()
    assert [(r.month, r.crime_total, r.rank) for r in out] == [(6, 1, 1), (5, 0, 2)]


def test_rolling_window_counts_calendar_days(spark):
    rows = [
        ("01", dt.date(2020, 1, 1)),
        ("1", dt.date(2020, 1, 28)),
        ("01", dt.date(2020, 1, 29)),
        ("x", dt.date(2020, 1, 29)),
    ]
    curated = spark.createDataFrame(rows, "area string, date_rptd date")
    out = calendar.rolling_28_day_counts_by_area(curated).orderBy("day").collect()
    assert [(r.area, r.daily, r.trailing_28) for r in out] == [(1, 1, 1), (1, 1, 2), (1, 1, 2)]


def test_year_over_year_previous_year_only(spark):
    rows = [("01", dt.date(y, 3, 1)) for y in (2015, 2016, 2016, 2018)]
    curated = spark.createDataFrame(rows, "area string, date_rptd date")
    out = calendar.year_over_year_by_area(curated).orderBy("year").collect()
    assert [(r.year, r.crime_total, r.previous_total, r.change) for r in out] == [
        (2015, 1, None, None),
        (2016, 2, 1, 1),
        (2018, 1, None, None),
    ]


def test_weekday_hour(spark):
    rows = [(dt.date(2024, 1, 1), "0930"), (dt.date(2024, 1, 7), "2400"), (None, "0100"), (dt.date(2024, 1, 2), "1175"), (dt.date(2024, 1, 2), "12:30")]
    curated = spark.createDataFrame(rows, "date_occ date, time_occ string")
    out = calendar.weekday_hour_counts(curated).orderBy("weekday").collect()
    assert [(r.weekday, r.hour, r.crime_total) for r in out] == [(1, 9, 1), (2, 11, 1)]
