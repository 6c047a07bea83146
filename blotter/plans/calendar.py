"""Counts over the calendar: busiest months, monthly and daily counts,
rolling totals, year-over-year change and reporting delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.clock import integer_text
from blotter.functions.codes import area_number
from blotter.functions.dates import days_between
from blotter.operators.ranking import top_n_per_group
from blotter.plans.sqltext import AREA_NUMBER_SQL, over_curated


def _month_counts(curated: DataFrame, date: str, keys=(), total=None) -> DataFrame:
    d = F.col(date)
    total = F.count(F.lit(1)) if total is None else total
    return (
        curated.where(d.isNotNull())
        .groupBy(*keys, F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(total.alias("crime_total"))
    )


def _busiest(counts: DataFrame, keys: list[str], n: int) -> DataFrame:
    # Larger totals first; equal totals go to the earlier month.
    order = [F.col("crime_total").desc(), F.col("month").asc()]
    return top_n_per_group(counts, keys, order, n)


def busiest_months(curated: DataFrame, n: int = 3) -> DataFrame:
    """For each report year, the ``n`` months with the most curated rows."""
    return busiest_of(_month_counts(curated, "date_rptd"), n)


def busiest_of(counts: DataFrame, n: int = 3) -> DataFrame:
    """As :func:`busiest_months`, from the ``crime_total`` of each year and month."""
    top = _busiest(counts, ["year"], n)
    return top.select("year", "month", "crime_total", "rank").orderBy("year", "rank")


def busiest_months_by_number(curated: DataFrame, n: int = 3) -> DataFrame:
    """As :func:`busiest_months`, counting only rows that carry a report number."""
    counts = _month_counts(curated, "date_rptd", total=F.count("dr_no"))
    top = _busiest(counts, ["year"], n)
    return top.select("year", "month", "crime_total", "rank").orderBy("year", "rank")


def busiest_months_by_occurrence(curated: DataFrame, n: int = 3) -> DataFrame:
    """For each occurrence year, the ``n`` months in which most incidents occurred."""
    top = _busiest(_month_counts(curated, "date_occ"), ["year"], n)
    return top.select("year", "month", "crime_total", "rank").orderBy("year", "rank")


def busiest_months_by_area(curated: DataFrame, n: int = 3) -> DataFrame:
    """For each area and report year, the ``n`` busiest months."""
    rows = curated.withColumn("area", area_number("area")).where(F.col("area").isNotNull())
    top = _busiest(_month_counts(rows, "date_rptd", keys=["area"]), ["area", "year"], n)
    return top.select("area", "year", "rank", "month", "crime_total")


def monthly_incident_counts(curated: DataFrame) -> DataFrame:
    """Curated rows per report year and month."""
    return _month_counts(curated, "date_rptd").select("year", "month", "crime_total")


def monthly_counts_by_area(curated: DataFrame) -> DataFrame:
    """Curated rows per area, report year and month; a non-integer area text
    is the NULL area."""
    rows = curated.withColumn("area", area_number("area"))
    return _month_counts(rows, "date_rptd", keys=["area"]).select(
        "area", "year", "month", "crime_total"
    )


def crime_part_mix_by_year(curated: DataFrame) -> DataFrame:
    """Rows per report year and crime part, with each part's share of the year."""
    d = F.col("date_rptd")
    counts = (
        curated.where(d.isNotNull())
        .groupBy(F.year(d).alias("year"), "part_1_2")
        .agg(F.count(F.lit(1)).alias("crime_total"))
    )
    year_total = F.sum("crime_total").over(Window.partitionBy("year"))
    return counts.select(
        "year", "part_1_2", "crime_total", (F.col("crime_total") / year_total).alias("share")
    )


def with_delay(curated: DataFrame, name: str = "delay") -> DataFrame:
    """Rows with both dates, plus the days from occurrence to report."""
    both = curated.where(F.col("date_rptd").isNotNull() & F.col("date_occ").isNotNull())
    return both.withColumn(name, days_between("date_rptd", "date_occ"))


def report_delay_by_year(curated: DataFrame, late_after_days: int = 365) -> DataFrame:
    """Per report year: rows, mean and largest delay, rows reported late."""
    rows = with_delay(curated)
    return rows.groupBy(F.year("date_rptd").alias("year")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.avg("delay").alias("mean_delay"),
        F.max("delay").alias("max_delay"),
        F.count(F.when(F.col("delay") > late_after_days, 1)).alias("over_year"),
    )


def late_reports(curated: DataFrame, late_after_days: int = 365) -> DataFrame:
    """Curated rows reported more than ``late_after_days`` after occurring."""
    rows = with_delay(curated, "delay_days")
    return rows.where(F.col("delay_days") > late_after_days).select(
        "dr_no", "area", "date_occ", "date_rptd", "delay_days"
    )


def _area_rows(curated: DataFrame) -> DataFrame:
    return curated.where(F.col("date_rptd").isNotNull()).withColumn(
        "area", area_number("area")
    ).where(F.col("area").isNotNull())


def daily_counts_by_area(curated: DataFrame) -> DataFrame:
    """Rows per integer area and report day."""
    return (
        _area_rows(curated)
        .groupBy("area", F.col("date_rptd").alias("day"))
        .agg(F.count(F.lit(1)).alias("daily"))
    )


def rolling_28_day_counts_by_area(curated: DataFrame) -> DataFrame:
    """Daily rows per area with the total of that day and the 27 before it."""
    return with_trailing_total(daily_counts_by_area(curated))


def with_trailing_total(daily: DataFrame, days: int = 28) -> DataFrame:
    """Daily counts with the total of that day and the ``days - 1`` calendar
    days before it. The window runs over one row per area and day, so its
    partitions are bounded by the calendar, not by the data volume."""
    w = (
        Window.partitionBy("area")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    return daily.select("area", "day", "daily", F.sum("daily").over(w).alias(f"trailing_{days}"))


def year_over_year_by_area(curated: DataFrame) -> DataFrame:
    """Per integer area and report year: rows, the previous calendar year's
    rows (NULL when that year has none) and the change between them."""
    yearly = (
        _area_rows(curated)
        .groupBy("area", F.year("date_rptd").alias("year"))
        .agg(F.count(F.lit(1)).alias("crime_total"))
    )
    prior = F.lag(F.struct("year", "crime_total")).over(
        Window.partitionBy("area").orderBy("year")
    )
    previous = F.when(prior.year == F.col("year") - 1, prior.crime_total)
    return yearly.select(
        "area",
        "year",
        "crime_total",
        previous.alias("previous_total"),
        (F.col("crime_total") - previous).alias("change"),
    )


def weekday_hour_counts(curated: DataFrame) -> DataFrame:
    """Rows per weekday of occurrence (1 Monday to 7 Sunday) and hour. The hour
    is the clock time by 100, minutes unchecked; times outside 0 to 2359 and
    rows without an occurrence date are left out."""
    t = integer_text("time_occ")
    return (
        curated.where(F.col("date_occ").isNotNull() & t.between(0, 2359))
        .groupBy((F.weekday("date_occ") + 1).alias("weekday"), F.floor(t / 100).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("crime_total"))
    )


_MONTHS = """SELECT CAST(year(date_rptd) AS INTEGER) AS year,
       CAST(month(date_rptd) AS INTEGER) AS month, {total} AS crime_total
FROM curated WHERE date_rptd IS NOT NULL GROUP BY 1, 2"""

_TOP3 = """, ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY crime_total DESC, month) AS INTEGER) AS rank
    FROM months)
SELECT year, month, crime_total, rank FROM ranked WHERE rank <= 3 ORDER BY year, rank"""

BUSIEST_MONTHS_SQL = over_curated(
    ", months AS (" + _MONTHS.format(total="count(*)") + ")" + _TOP3
)

BUSIEST_MONTHS_BY_NUMBER_SQL = over_curated(
    ", months AS (" + _MONTHS.format(total="count(dr_no)") + ")" + _TOP3
)

BUSIEST_MONTHS_BY_OCCURRENCE_SQL = over_curated(
    ", months AS ("
    + _MONTHS.format(total="count(*)").replace("date_rptd", "date_occ")
    + ")"
    + _TOP3
)

BUSIEST_MONTHS_BY_AREA_SQL = over_curated(
    f""", months AS (
    SELECT {AREA_NUMBER_SQL} AS area, CAST(year(date_rptd) AS INTEGER) AS year,
           CAST(month(date_rptd) AS INTEGER) AS month, count(*) AS crime_total
    FROM curated WHERE date_rptd IS NOT NULL AND {AREA_NUMBER_SQL} IS NOT NULL GROUP BY 1, 2, 3),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY area, year ORDER BY crime_total DESC, month) AS INTEGER) AS rank
    FROM months)
SELECT area, year, rank, month, crime_total FROM ranked WHERE rank <= 3"""
)

MONTHLY_INCIDENT_COUNTS_SQL = over_curated(_MONTHS.format(total="count(*)"))

MONTHLY_COUNTS_BY_AREA_SQL = over_curated(
    f"""SELECT {AREA_NUMBER_SQL} AS area, CAST(year(date_rptd) AS INTEGER) AS year,
       CAST(month(date_rptd) AS INTEGER) AS month, count(*) AS crime_total
FROM curated WHERE date_rptd IS NOT NULL GROUP BY 1, 2, 3"""
)

CRIME_PART_MIX_BY_YEAR_SQL = over_curated(
    """, parts AS (
    SELECT CAST(year(date_rptd) AS INTEGER) AS year, part_1_2, count(*) AS crime_total
    FROM curated WHERE date_rptd IS NOT NULL GROUP BY 1, 2)
SELECT year, part_1_2, crime_total,
       crime_total / sum(crime_total) OVER (PARTITION BY year) AS share
FROM parts"""
)

REPORT_DELAY_BY_YEAR_SQL = over_curated(
    """SELECT CAST(year(date_rptd) AS INTEGER) AS year, count(*) AS incidents,
       avg(date_rptd - date_occ) AS mean_delay,
       CAST(max(date_rptd - date_occ) AS INTEGER) AS max_delay,
       count(*) FILTER (WHERE date_rptd - date_occ > 365) AS over_year
FROM curated WHERE date_rptd IS NOT NULL AND date_occ IS NOT NULL GROUP BY 1"""
)

LATE_REPORTS_SQL = over_curated(
    """SELECT dr_no, area, date_occ, date_rptd, CAST(date_rptd - date_occ AS INTEGER) AS delay_days
FROM curated
WHERE date_rptd IS NOT NULL AND date_occ IS NOT NULL AND date_rptd - date_occ > 365"""
)

ROLLING_28_DAY_COUNTS_BY_AREA_SQL = over_curated(
    f""", daily AS (
    SELECT {AREA_NUMBER_SQL} AS area, date_rptd AS day, count(*) AS daily
    FROM curated WHERE date_rptd IS NOT NULL AND {AREA_NUMBER_SQL} IS NOT NULL GROUP BY 1, 2)
SELECT area, day, daily,
       sum(daily) OVER (PARTITION BY area ORDER BY day
                        RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW) AS trailing_28
FROM daily"""
)
