"""Curation, refresh, text export and validity checks on small built tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Row

from blotter import schemas
from blotter.operators.curation import curate, refresh_curated, write_curated
from blotter.plans import dayparts, quality
from blotter.sources.files import read_delimited_text, write_delimited_text


def raw_row(**values):
    base = {f.name: None for f in schemas.RAW_EXTRACT_SCHEMA.fields}
    base.update(values)
    return Row(**base)


@pytest.fixture
def extracts(spark):
    rows_a = [
        raw_row(dr_no="1", date_rptd="01/08/2020 12:00:00 AM", date_occ="01/07/2020 12:00:00 AM", vict_age=30),
        # Same report with another clock time: one curated row.
        raw_row(dr_no="1", date_rptd="01/08/2020 03:15:00 PM", date_occ="01/07/2020 12:00:00 AM", vict_age=30),
        # Amended report: differs in age, stays.
        raw_row(dr_no="1", date_rptd="01/08/2020 12:00:00 AM", date_occ="01/07/2020 12:00:00 AM", vict_age=31),
        raw_row(dr_no=None, date_rptd="1/8/2020 12:00:00 AM", premis_desc="STREET", time_occ="0930"),
    ]
    rows_b = [
        raw_row(dr_no="1", date_rptd="01/08/2020 12:00:00 AM", date_occ="01/07/2020 12:00:00 AM", vict_age=30),
        raw_row(dr_no="2", date_rptd="02/30/2020 12:00:00 AM", premis_desc="STREET", time_occ="2400"),
    ]
    schema = schemas.RAW_EXTRACT_SCHEMA
    return spark.createDataFrame(rows_a, schema), spark.createDataFrame(rows_b, schema)


def test_curate_collapses_clock_copies_only(extracts):
    a, b = extracts
    out = curate(a, b)
    assert out.columns == list(schemas.CURATED_COLUMNS)
    assert out.count() == 4
    assert curate(b, a).exceptAll(out).count() == 0


def test_write_fails_when_target_exists(spark, extracts):
    a, b = extracts
    path = os.path.join(tempfile.mkdtemp(prefix="curated-"), "t")
    write_curated(curate(a, b), path)
    assert spark.read.parquet(path).count() == 4
    with pytest.raises(AnalysisException):
        write_curated(curate(a, b), path)


def test_refresh_is_idempotent(spark, extracts):
    a, b = extracts
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "t")
    refresh_curated(spark, path, a)
    first = refresh_curated(spark, path, b)
    again = refresh_curated(spark, path, b)
    want = curate(a, b)
    assert first.count() == want.count() == again.count()
    assert first.exceptAll(want).count() == 0 and want.exceptAll(first).count() == 0


def test_refresh_with_a_longer_extract(spark, extracts):
    """An extract published again with more rows adds them, also after a stop."""
    a, b = extracts
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "t")
    refresh_curated(spark, path, a.limit(1))
    want = curate(a, b)
    for extract in (a, b.limit(1), b, a):
        got = refresh_curated(spark, path, extract)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_text_round_trip(spark, extracts):
    a, b = extracts
    path = os.path.join(tempfile.mkdtemp(prefix="text-"), "t")
    curated = curate(a, b)
    lines = write_delimited_text(curated, path)
    first = spark.read.text(path).first().value
    assert first.count("++") == 27
    assert sorted(r.line for r in lines.collect()) == sorted(r.value for r in spark.read.text(path).collect())
    fields = read_delimited_text(spark, path)
    got = {r.day_part: r.crime_total for r in dayparts.street_day_parts_from_text(fields).collect()}
    assert got == {"morning": 1, "bad-data": 1}


def test_short_text_line_drops(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="short-"), "t")
    spark.createDataFrame([("a++b++STREET",)], "value string").write.text(path)
    assert dayparts.street_day_parts_from_text(read_delimited_text(spark, path)).count() == 0


def test_validate_counts_and_quarantine(spark, extracts):
    a, b = extracts
    labels = spark.createDataFrame([("A", "x")], schemas.DESCENT_LABEL_SCHEMA)
    out = quality.validate_extracts({"a": a, "b": b}, labels).collect()
    got = {(r.extract, r.check): (r.failing_rows, r.total_rows) for r in out}
    assert len(got) == 12
    assert got[("a", "bad_report_date")] == (1, 4)
    assert got[("b", "bad_report_date")] == (1, 2)
    assert got[("a", "no_number")] == (1, 4)
    path = os.path.join(tempfile.mkdtemp(prefix="quarantine-"), "q")
    quality.write_quarantine(quality.unreadable_report_dates({"a": a, "b": b}), path)
    assert spark.read.parquet(path).count() == 2


def test_preview_orders_nulls_first(extracts):
    a, b = extracts
    out = quality.preview(curate(a, b), n=2).collect()
    assert out[0].dr_no is None and "crm_cd_1" not in out[0].asDict()
