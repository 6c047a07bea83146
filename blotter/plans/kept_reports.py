"""Headline reports of a published table, from counts that follow its changes.

Each report needs only counts: incidents per month, and per point and victim
descent. They are stored, and a replaced extract changes them by the rows that
left and entered.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.publications import PublishedTable
from blotter.operators.running_counts import RunningCounts
from blotter.plans.calendar import busiest_of
from blotter.plans.income import descents_of_points
from blotter.sources.tables import IncidentTables

# The columns that name a row of any report.
REPORT_KEYS = {"year": "int", "month": "int", "vict_descent": "string"}


@dataclass(frozen=True)
class KeptReports:
    """The busiest months, and victim descent in the poorest and richest ZIP codes.

    Counts are recorded under ``path``; ``lookups`` gives geocodes, incomes and labels.
    """

    table: PublishedTable
    path: str
    lookups: IncidentTables

    def refresh(self) -> dict[str, DataFrame]:
        """The reports on the table as it is now."""
        date = F.col("date_rptd")
        months = RunningCounts(
            self.table, f"{self.path}/months", (F.year(date).alias("year"), F.month(date).alias("month")), date.isNotNull()
        )
        points = tuple(map(F.col, ("lat", "lon", "vict_descent")))
        descents = RunningCounts(self.table, f"{self.path}/descents", points, F.col("vict_descent").isNotNull())
        t = self.lookups
        return {
            "busiest_months": busiest_of(months.refresh().withColumnRenamed("n", "crime_total")),
            "descent_by_income_extremes": descents_of_points(
                descents.refresh().withColumnRenamed("n", "c"), t.geocodes(), t.incomes(), t.descent_labels()
            ).withColumnRenamed("crimes", "crime_total"),
        }


def compare_reports(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Every row that a report has before or after, with both of its totals;
    NULL where the report lacks the row."""

    def rows(reports: dict[str, DataFrame], total: str) -> list[DataFrame]:
        return [
            df.select(
                F.lit(name).alias("report"),
                *[(F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in REPORT_KEYS.items()],
                *[(F.col("crime_total") if c == total else F.lit(None)).cast("bigint").alias(c) for c in ("before", "after")],
            )
            for name, df in reports.items()
        ]

    every = reduce(DataFrame.unionByName, rows(before, "before") + rows(after, "after"))
    return every.groupBy("report", *REPORT_KEYS).agg(F.max("before").alias("before"), F.max("after").alias("after"))
