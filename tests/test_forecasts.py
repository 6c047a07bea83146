"""Late reports still to come, forecasts of monthly counts and leads for open cases."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from blotter import jobs
from blotter.plans import leads
from blotter.plans.forecasts import COMPLETE_RECENT_COUNTS_SQL, complete_recent_counts, forecast_monthly_counts_by_area
from blotter.plans.leads import MATCH_OPEN_TO_SOLVED_CASES_SQL, match_open_to_solved_cases
from blotter.sources.tables import IncidentTables
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("job, sql", [
    (jobs.complete_recent_counts, COMPLETE_RECENT_COUNTS_SQL),
    (jobs.match_open_to_solved_cases, MATCH_OPEN_TO_SOLVED_CASES_SQL),
])
def test_equal_to_sql(spark, sf001, job, sql):
    got = job(spark, sf001)
    names, want = duckdb_rows(sf001, sql)
    assert got.columns == names
    assert_same_rows(got.collect(), want)


def test_growth_of_made_up_months(spark):
    """January's reports double after a month, so February's should, too."""
    day = lambda m: dt.date(2024, m, 9)
    rows = [(day(1), day(1))] * 2 + [(day(1), day(2))] * 2 + [(day(2), day(2))] * 3
    rows += [(dt.date(2023, 12, 1), day(1)), (day(2), day(1)), (None, day(1)), (day(1), None)]
    made_up = spark.createDataFrame(rows, "date_occ date, date_rptd date")
    assert sorted(complete_recent_counts(made_up).collect()) == [(2024, 1, 4, 4.0), (2024, 2, 3, 6.0)]
    assert complete_recent_counts(made_up.limit(0)).count() == 0


def test_forecasts_beat_last_year(spark, sf001):
    curated = IncidentTables(spark, sf001).curated()
    rows = forecast_monthly_counts_by_area(curated).collect()
    areas = {r.area for r in rows}
    assert len(rows) == 24 * len(areas) and all(r.forecast >= 0 for r in rows)
    known = {(r.area, r.year, r.month): r.crime_total for r in jobs.monthly_counts_by_area(spark, sf001).collect()}
    test = [r for r in rows if r.incidents is not None]
    assert len(test) == 12 * len(areas)
    assert all(r.incidents == known.get((r.area, r.month.year, r.month.month), 0) for r in test)
    last_year = sum(abs(known.get((r.area, r.month.year - 1, r.month.month), 0) - r.incidents) for r in test)
    assert sum(abs(r.forecast - r.incidents) for r in test) <= last_year

    first = min(r.month for r in test)
    changed = curated.where(f"date_rptd < '{first}'").unionByName(curated.where(f"date_rptd = '{max(r.month for r in test)}'"))
    again = {(r.area, r.month): r.forecast for r in forecast_monthly_counts_by_area(changed).collect()}
    assert all(again[r.area, r.month] == pytest.approx(r.forecast) for r in test)


def test_forecasts_of_short_series(spark):
    """Made-up areas: one month of reports only, and no report at all."""
    schema = "area string, date_rptd date"
    rows = forecast_monthly_counts_by_area(spark.createDataFrame([("01", dt.date(2024, 5, 2)), ("1", dt.date(2024, 5, 3)), ("x", None)], schema)).collect()
    assert sorted((str(r.month), r.incidents, r.forecast) for r in rows)[:2] == [("2024-05-01", 2, 0.0), ("2024-06-01", None, 2.0)]
    assert len(rows) == 13
    assert forecast_monthly_counts_by_area(spark.createDataFrame([], schema)).count() == 0


def test_leads_equal_a_search_of_all_pairs(spark):
    """Made-up cases with few codes, so that many matches tie; some span several rows."""
    draw = random.Random(5)
    rows = [(str(draw.randrange(250)), draw.choice("12"), " ".join(draw.choices("abcdefghij", k=draw.randrange(5))), draw.choice(["IC", " ic ", "AA", "JA", None, "AO"])) for _ in range(320)]
    rows += [("900", "1", " ".join(f"n{i}" for i in range(60)), "IC"), ("901", "1", " ".join(f"n{i}" for i in range(59)), "JA"), (None, "1", "a", "AA"), ("902", None, "a", "AA"), ("903", "1", None, "AA")]
    rows += rows[:40]
    cases = {}
    for no, crime, codes, status in rows:
        if no and crime:
            held, states = cases.setdefault((no, crime), (set(), set()))
            held.update((codes or "").split())
            states.add((status or "").strip().upper())
    cases = {k: v for k, v in cases.items() if v[0]}
    weight = {c: math.log(1 + len(cases) / sum(c in held for held, _ in cases.values())) for held, _ in cases.values() for c in held}
    total = lambda codes: math.fsum(weight[c] for c in codes)
    want = {}
    for (a, (mine, states)), (b, (other, theirs)) in itertools.product(cases.items(), cases.items()):
        if a[1] == b[1] and states == {"IC"} and theirs & {"AA", "JA"} and mine & other:
            want.setdefault(a, []).append((total(mine & other) / total(mine | other), b[0], len(mine & other)))
    schema = "dr_no string, crm_cd string, mocodes string, status string"
    got = {(r.dr_no, r.crm_cd): r for r in match_open_to_solved_cases(spark.createDataFrame(rows, schema)).collect()}
    assert got.keys() == want.keys() and len(got) > 50
    for case, found in want.items():
        best = max(found)[0]
        likeness, no, shared = min((f for f in found if f[0] >= best - 1e-9), key=lambda f: f[1])
        assert (got[case].match_dr_no, got[case].shared_codes) == (no, shared)
        assert got[case].likeness == pytest.approx(likeness)
    assert match_open_to_solved_cases(spark.createDataFrame([], schema)).count() == 0


def test_leads_do_not_depend_on_blocks(spark, monkeypatch):
    """Made-up cases of two crimes, compared whole and in many small blocks."""
    draw = random.Random(7)
    rows = [(str(i), draw.choice("12"), " ".join(draw.choices([f"c{n}" for n in range(40)], k=draw.randint(1, 6))), draw.choice(["IC", "IC", "AA"])) for i in range(600)]
    cases = spark.createDataFrame(rows, "dr_no string, crm_cd string, mocodes string, status string")
    whole = sorted(match_open_to_solved_cases(cases).collect())
    monkeypatch.setattr(leads, "BLOCK_SETS", 30)
    parts = sorted(match_open_to_solved_cases(cases).collect())
    assert len(whole) > 300 and [r[:3] + r[4:] for r in parts] == [r[:3] + r[4:] for r in whole]
    assert [r.likeness for r in parts] == pytest.approx([r.likeness for r in whole])
