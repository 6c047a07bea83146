"""Reports over stored tables and CSV files equal those over the raw extracts."""

from __future__ import annotations

import tempfile

from blotter import jobs, schemas
from blotter.plans.codetables import incident_code_tables
from blotter.sources.files import write_csv
from blotter.sources.tables import EXTRACT_TABLES, IncidentTables


def _rows(df):
    return sorted(map(str, df.collect()))


def test_report_run_equals_single_reports(spark, sf0001):
    run = jobs.incident_report_run(spark, sf0001).cache()
    for report, columns in (
        ("busiest_months", ["year", "month", "crime_total"]),
        ("assigned_station_by_year", ["year", "distance", "crime_total"]),
    ):
        got = run.where(run.report == report).select(*columns)
        assert _rows(got) == _rows(getattr(jobs, report)(spark, sf0001).select(*columns))
    assert run.select("report").distinct().count() == 7


def test_csv_keeps_every_value(spark):
    """The texts are made up to hold what CSV treats specially."""
    texts = ["a,b", 'say "x"', '"', "back\\slash", "two\nlines", "cr\rhere", "  spaces ", "007", "Ñ", "", None, "#", "\\\"", "a\r\nb"]
    width = len(schemas.RAW_EXTRACT_SCHEMA)
    location = schemas.RAW_EXTRACT_SCHEMA.fieldNames().index("location")
    rows = [tuple(t if i == location else "n" if i == 0 else None for i in range(width)) for t in texts]
    raw = spark.createDataFrame(rows, schemas.RAW_EXTRACT_SCHEMA)
    published = IncidentTables(spark, tempfile.mkdtemp(prefix="csv-"), fmt="csv")
    for name in EXTRACT_TABLES:
        write_csv(raw.toDF(*[f"{name} {i}" for i in range(width)]), published.path(name))
    got = [r.location for r in jobs.curate_csv_extracts(spark, published).collect()]
    assert sorted(got, key=str) == sorted({t or None for t in texts}, key=str)


def test_curated_csv_is_compressed(spark, sf0001):
    published = IncidentTables(spark, tempfile.mkdtemp(prefix="csv-"), fmt="csv")
    for name in EXTRACT_TABLES:
        write_csv(IncidentTables(spark, sf0001).extract(name), published.path(name))
    files = jobs.curate_csv_extracts(spark, published).inputFiles()
    assert files and all(f.endswith(".csv.gz") for f in files)


def test_code_tables(spark):
    rows = [("ic", "Open"), (" IC", "Open"), ("IC", "open"), ("IC", None), ("IC", None), ("IC", None), ("AA", None), (None, "x")]
    names = schemas.CURATED_COLUMNS
    full = [tuple(dict(zip(("status", "status_desc"), r)).get(c) for c in names) for r in rows]
    got = incident_code_tables(spark.createDataFrame(full, schemas.CURATED_SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [("status", "AA", None, 1, 0), ("status", "IC", "Open", 6, 2)]
