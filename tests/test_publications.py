"""Replaced extracts: the stored table, its changes, and the reports that follow them."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import jobs, schemas
from blotter.operators import publications, running_counts
from blotter.operators.curation import curate
from blotter.operators.publications import PublishedTable
from blotter.plans.kept_reports import KeptReports, compare_reports
from blotter.sources.tables import IncidentTables


def _same(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _raw(spark, *reports):
    """Made-up raw rows: number, report date and status."""
    names = schemas.RAW_EXTRACT_SCHEMA.fieldNames()
    rows = [tuple({"dr_no": n, "date_rptd": d, "status": s}.get(c) for c in names) for n, d, s in reports]
    return spark.createDataFrame(rows, schemas.RAW_EXTRACT_SCHEMA)


def _found(rows):
    return sorted((r.dr_no, r.status) for r in rows.collect())


JAN, FEB, NONE = "01/05/2020 12:00:00 AM", "02/05/2020 12:00:00 AM", "UNKNOWN"


def test_withdrawn_rows_leave_unless_held_elsewhere(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "table"))
    assert table.read().count() == 0 and table.version() == 0
    table.replace("old", _raw(spark, ("1", JAN, "IC"), ("2", JAN, "IC"), ("2", JAN, "IC"), ("9", NONE, "IC")))
    table.replace("new", _raw(spark, ("2", JAN, "IC"), ("3", FEB, "IC"), ("8", NONE, None)))
    assert _found(table.read()) == [("1", "IC"), ("2", "IC"), ("3", "IC"), ("8", None), ("9", "IC")]
    last = table.replace("new", _raw(spark, ("4", JAN, "IC")))
    assert _found(table.read()) == [("1", "IC"), ("2", "IC"), ("4", "IC"), ("9", "IC")]
    changes = {(r.change, r.dr_no) for r in table.changes(last - 1, last).collect()}
    assert changes == {("removed", "3"), ("removed", "8"), ("added", "4")}
    assert _found(table.read(last - 1)) == [("1", "IC"), ("2", "IC"), ("3", "IC"), ("8", None), ("9", "IC")]
    table.replace("old", _raw(spark))
    assert _found(table.read()) == [("4", "IC")]


def test_rows_move_once_and_months_split(spark, tmp_path, monkeypatch):
    """Made-up months larger than a part; equal rows still meet."""
    monkeypatch.setattr(publications, "PART_ROWS", 10)
    table = PublishedTable(spark, str(tmp_path / "table"))
    table.replace("old", _raw(spark, *((str(n), JAN, "IC") for n in range(60)), ("x", FEB, "IC")))
    table.replace("new", _raw(spark, *((str(n % 40), JAN, "IC") for n in range(80)), ("y", NONE, "IC")))
    assert _found(table.read()) == sorted([(str(n), "IC") for n in range(60)] + [("x", "IC"), ("y", "IC")])
    table.replace("old", _raw(spark))
    assert _found(table.read()) == sorted([(str(n), "IC") for n in range(40)] + [("y", "IC")])


def test_rows_of_other_extracts_stay_in_place(spark, tmp_path):
    """Made-up reports; a shown row that leaves is shown for the extract that still holds it."""
    table = PublishedTable(spark, str(tmp_path / "table"))
    table.replace("old", _raw(spark, *((str(n), JAN, "IC") for n in range(60))))
    folders = set((tmp_path / "table").glob("rows-*"))
    table.replace("new", _raw(spark, ("1", JAN, "IC"), ("x", JAN, "IC"), ("x", JAN, None)))
    (added,) = set((tmp_path / "table").glob("rows-*")) - folders
    assert spark.read.parquet(str(added)).count() == 3 and table.read().count() == 62
    for _ in range(2):
        table.replace("old", _raw(spark, ("2", JAN, "IC")))
        assert _found(table.read().where("status = 'IC'")) == [("1", "IC"), ("2", "IC"), ("x", "IC")]
    table.replace("old", _raw(spark, ("1", JAN, "IC")))
    last = table.replace("new", _raw(spark))
    assert _found(table.read()) == [("1", "IC")] and table.changes(last - 1, last).count() == 2


def test_equals_curation_after_rerun_and_stop(spark, sf0001, tmp_path, monkeypatch):
    """A made-up first publication, a stop before the switch, and a repeated run."""
    t = IncidentTables(spark, sf0001)
    older, newer = t.extracts()
    table = PublishedTable(spark, str(tmp_path / "table"))
    table.replace("older", older)
    first = newer.where("part_1_2 = '1'").withColumn("status", F.lit("IC"))
    table.replace("newer", first)
    before = table.read()

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(publications, "add_record", stop)
        with pytest.raises(KeyboardInterrupt):
            table.replace("newer", newer)
    assert _same(table.read(), curate(older, first)) and table.version() == 2
    table.replace("newer", newer)
    assert _same(table.read(), t.curated())
    changes = table.changes(2, 3)
    rows = lambda kind: changes.where(F.col("change") == kind).drop("change")
    assert _same(before.unionByName(rows("added")), table.read().unionByName(rows("removed")))
    assert rows("added").intersect(rows("removed")).count() == 0 < rows("removed").count()
    table.replace("newer", newer)
    assert _same(table.read(), t.curated()) and table.changes(3, 4).count() == 0


def test_reports_equal_a_recount(spark, sf0001, tmp_path, monkeypatch):
    """Extracts replaced several times between refreshes, with a stop in one of them."""
    t = IncidentTables(spark, sf0001)
    older, newer = t.extracts()
    table = PublishedTable(spark, str(tmp_path / "table"))
    reports = KeptReports(table, str(tmp_path / "reports"), t)

    def check(*extracts):
        got = compare_reports({}, reports.refresh())
        curated = reduce(DataFrame.unionByName, [curate(e) for e in extracts]).distinct()
        curated.write.mode("overwrite").parquet(str(tmp_path / "curated"))
        stored = IncidentTables(spark, sf0001, stored=str(tmp_path / "curated"))
        fresh = {
            "busiest_months": jobs.busiest_months(spark, stored),
            "descent_by_income_extremes": jobs.descent_by_income_extremes(spark, stored).withColumnRenamed("crimes", "crime_total"),
        }
        assert _same(got, compare_reports({}, fresh)) and got.count() > 0

    table.replace("older", older)
    check(older)
    table.replace("newer", newer)
    table.replace("older", older.where("area > '10'"))
    half = newer.where("vict_sex = 'F'")
    table.replace("newer", half)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(running_counts, "add_record", stop)
        with pytest.raises(KeyboardInterrupt):
            reports.refresh()
    check(older.where("area > '10'"), half)
    reports.refresh()
    check(older.where("area > '10'"), half)
