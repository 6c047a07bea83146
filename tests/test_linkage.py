"""Reports without a number find their incident, and only theirs."""

from __future__ import annotations

import numpy as np
import pandas as pd

from blotter.operators.linkage import _details, link_reports

_SCHEMA = (
    "dr_no string, day string, area string, location string, crm_cd string, premis_cd string, "
    "vict_age int, vict_sex string, vict_descent string, lat double, lon double"
)


def _frame(spark, rows: pd.DataFrame):
    plain = [tuple(None if pd.isna(v) else v for v in r) for r in rows.convert_dtypes().astype(object).itertuples(index=False)]
    return spark.createDataFrame(plain, _SCHEMA).selectExpr("*", "cast(day as date) date_occ")


def _made_up(n: int) -> pd.DataFrame:
    """Invented incidents on 80 blocks over half a year."""
    draw = np.random.default_rng(11)
    block = draw.integers(0, 80, n)
    return pd.DataFrame({
        "dr_no": [f"n{i}" for i in range(n)],
        "day": (pd.Timestamp("2021-01-01") + pd.to_timedelta(draw.integers(0, 180, n), "D")).strftime("%Y-%m-%d"),
        "area": np.char.add("0", (block % 9 + 1).astype(str)), "location": [f"{b}00  OAK ST" for b in block],
        "crm_cd": draw.integers(300, 330, n).astype(str), "premis_cd": draw.integers(100, 110, n).astype(str),
        "vict_age": draw.integers(15, 80, n), "vict_sex": draw.choice(["F", "M"], n), "vict_descent": draw.choice(list("ABHW"), n),
        "lat": 34 + block / 1000, "lon": -118 - block / 1000,
    })


def test_reports_find_their_incident(spark):
    rows = _made_up(3000)
    reports = rows.assign(location=rows.location.str.lower(), area=rows.area.str[1:])
    kind = np.arange(len(rows)) % 5
    reports["day"] = reports["day"].where(kind != 1, (pd.to_datetime(rows.day) + pd.Timedelta("1D")).dt.strftime("%Y-%m-%d"))
    reports.loc[kind == 2, ["lat", "lon"]] = None
    reports.loc[kind == 3, ["crm_cd", "vict_age"]] = None
    reports.loc[kind == 4, "location"] = None
    on_file = _frame(spark, rows[rows.index % 7 > 0])
    found = link_reports(_frame(spark, reports), on_file).select("dr_no", "matched").toPandas()
    assert len(found) == len(rows)
    known = found.dr_no.str[1:].astype(int) % 7 > 0
    matched = found[found.matched.notna()]
    assert (found.matched == found.dr_no)[known].mean() >= 0.95
    assert (matched.matched == matched.dr_no).mean() >= 0.98


def test_nothing_to_match(spark):
    rows = _made_up(5)
    empty = pd.DataFrame({c: [None] * 3 for c in rows.columns})
    for reports, on_file in ((rows, rows[:0]), (rows[:0], rows), (empty, rows), (rows, empty)):
        found = link_reports(_frame(spark, reports), _frame(spark, on_file)).collect()
        assert [r.matched for r in found] == [None] * len(reports)


def test_whole_rows_are_not_compared_first(spark):
    """Details are made distinct once, though the made-up rows were made distinct before."""
    rows = _frame(spark, _made_up(20)).distinct()
    plan = _details(rows, rows.dr_no).distinct()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1
