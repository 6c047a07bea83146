"""Streamed burglary alerts against a search over all pairs, with late rows and restarts."""

from __future__ import annotations

import numpy as np
import pandas as pd

from blotter import jobs, schemas
from blotter.streaming import incidents as streams
from blotter.streaming import near_repeats
from tests.geodesy import vincenty_km


def _made_up(n: int) -> pd.DataFrame:
    """Invented burglaries on a small grid; a tenth of the numbers come again, amended."""
    draw = np.random.default_rng(9)
    number = np.where(np.arange(n) % 10 == 0, draw.integers(0, n, n), np.arange(n))
    return pd.DataFrame({
        "dr_no": number.astype(str), "crm_cd": "310",
        "date_occ": pd.Timestamp("2019-12-01") + pd.to_timedelta(draw.integers(0, 200, n), "D"),
        "lat": 34 + draw.integers(0, 15, n) * 0.0004, "lon": -118.2 + draw.integers(0, 15, n) * 0.0005,
    })


def _expected(rows: pd.DataFrame) -> dict:
    events = rows.sort_values(["date_occ", "lat", "lon"]).drop_duplicates("dr_no").sort_values(["date_occ", "dr_no"])
    a, b = np.triu_indices(len(events), 1)
    lat, lon, day, number = (events[c].values for c in ("lat", "lon", "date_occ", "dr_no"))
    metres, days = vincenty_km(lat[a], lon[a], lat[b], lon[b]) * 1000, (day[b] - day[a]) // np.timedelta64(1, "D")
    metres[(lat[a] == lat[b]) & (lon[a] == lon[b])] = 0
    near = np.flatnonzero((metres <= 200) & (days <= 28))
    return {(number[a[i]], number[b[i]]): (days[i], metres[i]) for i in near}


def test_late_rows_correct_earlier_alerts(spark, tmp_path):
    rows = _made_up(600)
    names = [c for c in rows.columns if c != "date_occ"]
    table = str(tmp_path / "curated")
    for part in range(3):  # each run resumes from the checkpoint of the one before
        own = spark.createDataFrame(rows.iloc[part::3].assign(date_occ=lambda x: x.date_occ.astype(str)))
        full = own.selectExpr(*[
            f"cast({f.name if f.name in (*names, 'date_occ') else 'null'} as {f.dataType.simpleString()}) {f.name}" for f in schemas.CURATED_SCHEMA.fields
        ])
        full.write.mode("append").parquet(table)
        near_repeats.write_alerts_to(streams.follow_curated(spark, table), str(tmp_path / "out"), str(tmp_path / "ck"))
        got = {(r.first_dr_no, r.second_dr_no): (r.days, r.distance_m) for r in near_repeats.current_alerts(spark, str(tmp_path / "out")).collect()}
        seen = pd.concat([rows.iloc[i::3] for i in range(part + 1)])
        want = _expected(seen)
        assert got.keys() == want.keys() and len(want) > 100
        assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-4 for k in want)


def test_as_many_as_the_batch_report_counts(spark, sf0001):
    pairs = jobs.near_repeat_burglaries(spark, sf0001).selectExpr("sum(pairs)").first()[0]
    assert jobs.stream_near_repeat_alerts(spark, sf0001).count() == pairs


def test_without_burglaries(spark, tmp_path):
    one = spark.createDataFrame([("1", "510")], "dr_no string, crm_cd string")
    one.selectExpr(*[f"cast({c.name if c.name in one.columns else 'null'} as {c.dataType.simpleString()}) {c.name}" for c in schemas.CURATED_SCHEMA]).write.parquet(f"{tmp_path}/curated")
    near_repeats.write_alerts_to(streams.follow_curated(spark, f"{tmp_path}/curated"), f"{tmp_path}/out", f"{tmp_path}/ck")
    assert near_repeats.current_alerts(spark, f"{tmp_path}/out").count() == 0
