"""Level shifts, recurring codes and merged summaries against plain searches."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from blotter import jobs
from blotter.plans import combinations, estimates
from blotter.plans.combinations import recurring_code_combinations
from blotter.plans.shifts import cut_series, monthly_count_shifts_by_area
from blotter.sources.tables import IncidentTables


def _best_cuts(counts):
    """Of all cuttings, the cheapest; ties to fewer cuts, then to earlier ones."""
    n, found = len(counts), []
    penalty = (np.diff(counts) ** 2).mean() * np.log(n) if n > 1 else 0
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = np.split(np.array(counts, float), cuts)
            found.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + k * penalty, k, cuts))
    least = min(found)[0]
    return list(min((k, cuts) for cost, k, cuts in found if cost <= least * (1 + 1e-9) + 1e-12)[1])


def test_cuts_equal_the_best_of_all():
    draw = np.random.default_rng(1)
    series = [[5], [3, 3, 3], [0, 9], [1, 1, 9, 9, 1, 1], [0, 10, 0, 10], [10**10, 10**10, 5, 5, 5, 5]]
    series += [list(draw.integers(0, 3, 9) + 6 * (np.arange(9) > 4) - 6 * (np.arange(9) > 6)) for _ in range(40)]
    got = [cut_series(np.array(s)) for s in series]
    assert got == [_best_cuts(s) for s in series]
    assert {len(cuts) for cuts in got} >= {0, 1, 2}


def test_stretches_cover_each_series(spark):
    """Made-up reports: area 1 shifts in 2021 and has a month without any."""
    months = [d for d in pd.date_range("2020-01-01", "2021-12-01", freq="MS") if d != pd.Timestamp("2020-05-01")]
    rows = [("01" if i % 2 else "1", str(d.date())) for d in months for i in range(40 if d.year > 2020 else 2)]
    rows += [("2", "2020-03-09"), ("x", "2020-03-09"), (None, "2020-03-09"), ("3", None)]
    curated = spark.createDataFrame(rows, "area string, day string").selectExpr("area", "cast(day as date) date_rptd")
    got = sorted((r.area, str(r.first_month), str(r.last_month), r.mean_count) for r in monthly_count_shifts_by_area(curated).collect())
    assert got == [(1, "2020-01-01", "2020-12-01", 22 / 12), (1, "2021-01-01", "2021-12-01", 40.0), (2, "2020-03-01", "2020-03-01", 1.0)]


def _counted(rows, least):
    sets = Counter(s for codes in rows for k in range(1, len(codes) + 1) for s in itertools.combinations(sorted(codes), k))
    return {s: n for s, n in sets.items() if n >= least}


def test_combinations_equal_a_count_of_all_sets(spark, monkeypatch):
    monkeypatch.setattr(combinations, "LEAST_INCIDENTS", 4)
    draw = np.random.default_rng(3)
    raw = [(str(draw.integers(3)), None if draw.random() < 0.2 else str(draw.integers(3)), None, " ".join(map(str, draw.integers(0, 6, draw.integers(0, 5))))) for _ in range(300)]
    raw += [(None, None, None, None), ("7", "7", "7", " 7  7 ")] * 4
    curated = spark.createDataFrame(raw, "crm_cd string, premis_cd string, weapon_used_cd string, mocodes string")
    codes = [{f"{k}:{v}" for k, v in zip(("crime", "premise", "weapon"), r) if v} | {f"mo:{m}" for m in (r[3] or "").split()} for r in raw]
    want = _counted(codes, 4)
    got = {r.codes: (r.size, r.incidents, r.lift) for r in recurring_code_combinations(curated).collect()}
    assert got.keys() == {" ".join(s) for s in want if len(s) > 1} and len(got) > 50
    for s, n in want.items():
        if len(s) > 1:
            chance = np.prod([want[(code,)] / len(raw) for code in s])
            assert got[" ".join(s)][:2] == (len(s), n) and got[" ".join(s)][2] == pytest.approx(n / len(raw) / chance)
    assert recurring_code_combinations(curated.limit(2)).count() == 0


def test_blocks_together_find_every_set(spark, monkeypatch):
    """Made-up codes, some with a space inside; sets recur in all, but not in every block."""
    monkeypatch.setattr(combinations, "BLOCK_ROWS", 70)
    monkeypatch.setattr(combinations, "LEAST_INCIDENTS", 30)
    draw = np.random.default_rng(5)
    raw = [(f"a {draw.integers(3)}", " ".join(map(str, draw.integers(0, 7, 4)))) for _ in range(400)]
    curated = spark.createDataFrame(raw, "crm_cd string, mocodes string").selectExpr("*", "'' premis_cd", "'' weapon_used_cd")
    want = _counted([{f"crime:{c}", *(f"mo:{m}" for m in ms.split())} for c, ms in raw], 30)
    got = {r.codes: r.incidents for r in recurring_code_combinations(curated).collect()}
    assert got == {" ".join(s): n for s, n in want.items() if len(s) > 1} and len(got) > 10


def test_every_span_within_five_percent(spark, sf0001):
    got = jobs.distinct_blocks_any_period(spark, sf0001).toPandas()
    rows = IncidentTables(spark, sf0001).curated().select("lat", "lon", "date_rptd").toPandas().dropna()
    rows = rows[(rows.lat != 0) & (rows.lon != 0)]
    month = pd.to_datetime(rows.date_rptd).dt.to_period("M")
    blocks = {m: set(zip(g.lat, g.lon)) for m, g in rows.groupby(month)}
    known, seen = sorted(blocks), {}
    for i, first in enumerate(known):
        union = set()
        for last in known[i:]:
            union |= blocks[last]
            seen[first, last] = len(union)
    spans = zip(pd.to_datetime(got.first_month).dt.to_period("M"), pd.to_datetime(got.last_month).dt.to_period("M"), got.blocks)
    estimates_ = {(a, b): n for a, b, n in spans}
    assert estimates_.keys() == seen.keys() and len(got) == len(seen)
    assert all(abs(estimates_[k] / n - 1) <= 0.05 for k, n in seen.items())


def test_repeated_rows_leave_summaries_alone(spark, sf0001):
    curated = IncidentTables(spark, sf0001).curated()
    once, twice = (estimates.distinct_blocks_any_period(estimates.month_block_summaries(c)).collect() for c in (curated, curated.unionAll(curated)))
    assert sorted(once) == sorted(twice)
