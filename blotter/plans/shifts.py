"""When an area's monthly incident level shifted for good.

A series of monthly counts is cut into stretches at the lowest cost: the squared
differences from each stretch's mean, plus a penalty for every cut. The search is
exact. It adds one cut at a time and stops once the penalties alone cost more than
the best cutting found. Each area's series, at most a few hundred months, is cut in
a task of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.codes import area_number

TIE = 1e-9  # costs this close, as a share, are equal


def _stretch_costs(counts: np.ndarray) -> np.ndarray:
    """Entry (i, j): squared differences from the mean in months i to j - 1."""
    n = len(counts)
    whole = counts.astype(object)  # Python's whole numbers, as squares can exceed 64 bits
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (whole, whole * whole))
    costs = np.full((n + 1, n + 1), np.inf)
    for i in range(n):
        size = np.arange(1, n - i + 1)
        costs[i, i + 1 :] = (size * (squares[i + 1 :] - squares[i]) - (sums[i + 1 :] - sums[i]) ** 2) / size
    return costs


def cut_series(counts: np.ndarray) -> list[int]:
    """Where new stretches begin, in order; empty if the level never shifted.

    Of equal costs, fewer cuts win, then the earlier first cut that differs.
    """
    n, costs = len(counts), _stretch_costs(counts)
    steps = np.diff(counts.astype(float))
    penalty = (steps**2).mean() * np.log(n) if n > 1 else 0.0
    rest = [costs[:, n]]  # lowest cost from each month to the end, by number of cuts
    best = rest[0][0]
    while len(rest) < n and len(rest) * penalty < best:
        rest.append((costs[:, 1:n] + rest[-1][None, 1:n]).min(1))
        best = min(best, rest[-1][0] + (len(rest) - 1) * penalty)
    most = best * (1 + TIE)
    left = next(k for k, cost in enumerate(rest) if cost[0] + k * penalty <= most)
    at, spent, cuts = 0, left * penalty, []
    while left:
        left -= 1
        ends = spent + costs[at, 1:n] + rest[left][1:n]
        cut = int(np.flatnonzero(ends <= max(most, ends.min()))[0]) + 1
        spent, at = spent + costs[at, cut], cut
        cuts.append(cut)
    return cuts


def _stretches(rows: pd.DataFrame) -> pd.DataFrame:
    series = rows.set_index(pd.PeriodIndex(pd.to_datetime(rows["month"]), freq="M"))["n"]
    series = series.reindex(pd.period_range(series.index.min(), series.index.max(), freq="M"), fill_value=0)
    starts = [0, *cut_series(series.to_numpy())]
    ends = [*starts[1:], len(series)]
    day = lambda at: series.index[at].to_timestamp().date()
    return pd.DataFrame({
        "area": rows["area"].iloc[0], "first_month": [day(i) for i in starts], "last_month": [day(j - 1) for j in ends],
        "mean_count": [float(series.iloc[i:j].mean()) for i, j in zip(starts, ends)],
    })


def monthly_count_shifts_by_area(curated: DataFrame) -> DataFrame:
    """Stretches of months with a steady number of reports, for each area.

    A series runs from the area's first to its last month with reports; months
    between them without any count as 0. Rows without a report date or with an area
    that is no whole number are left out.
    """
    rows = curated.select(area_number("area").alias("area"), F.trunc("date_rptd", "month").alias("month"))
    counts = rows.where("area is not null and month is not null").groupBy("area", "month").agg(F.count("*").alias("n"))
    return counts.groupBy("area").applyInPandas(_stretches, "area int, first_month date, last_month date, mean_count double")
