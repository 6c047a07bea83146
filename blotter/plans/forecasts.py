"""Counts that late reports will still raise, and counts of months to come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.codes import area_number
from blotter.plans.sqltext import over_curated
from blotter.session import stored

YEAR = 12


def _month_number(date: str) -> Column:
    """Months since the start of year 0."""
    return F.year(date) * YEAR + F.month(date) - 1


def complete_recent_counts(curated: DataFrame) -> DataFrame:
    """Incidents ``reported`` so far for each month in which they occurred, and how many
    are ``expected`` once late reports are in.

    A month's count grows with its age as the counts of earlier months did: by the
    chain-ladder method, growth from one age to the next is taken over all months old
    enough to show both. Rows that lack a date, were reported before they occurred, or
    occurred before the first month of reports are left out.
    """
    rows = curated.where("date_occ <= date_rptd").select(
        _month_number("date_occ").alias("month"), (_month_number("date_rptd") - _month_number("date_occ")).alias("delay")
    )
    counts = stored(rows.groupBy("month", "delay").agg(F.count("*").alias("n")), "report-delays")
    first, last = counts.agg(F.min(F.col("month") + F.col("delay")), F.max(F.col("month") + F.col("delay"))).first()
    counts = counts.where(F.col("month") >= F.lit(first))

    # A row counts at every age from its delay up to its month's last known age.
    age, n, none = F.lit(last) - F.col("month") + 1, F.col("n"), F.lit(0).cast("long")
    enters = counts.select(F.col("delay").alias("age"), n.alias("change"), n.alias("new"))
    leaves = counts.select(age.alias("age"), (-n).alias("change"), none.alias("new"))
    ages = enters.unionByName(leaves).groupBy("age").agg(F.sum("change").alias("change"), F.sum("new").alias("new"))
    ages = ages.withColumn("grown", F.sum("change").over(Window.orderBy("age")))
    before = F.col("grown") - F.col("new")
    ages = ages.where("age > 0").withColumn("growth", F.when(before > 0, F.col("grown") / before).otherwise(1.0))
    ages = ages.select("age", F.product("growth").over(Window.orderBy(F.desc("age"))).alias("still"))

    months = counts.groupBy("month").agg(F.sum("n").alias("reported")).withColumn("age", age)
    return months.join(ages, "age").select(
        F.expr(f"month div {YEAR}").cast("int").alias("year"), (F.col("month") % YEAR + 1).cast("int").alias("month"),
        "reported", (F.col("reported") * F.col("still")).alias("expected"),
    )


# The same growth, worked out for each month and delay by counting rows again.
COMPLETE_RECENT_COUNTS_SQL = over_curated(""", dated AS (
    SELECT year(date_occ) * 12 + month(date_occ) - 1 AS m, year(date_rptd) * 12 + month(date_rptd) - 1 AS r
    FROM curated WHERE date_occ <= date_rptd
), span AS (SELECT min(r) AS f, max(r) AS l FROM dated),
counts AS (SELECT m, r - m AS d, count(*) AS n FROM dated, span WHERE m >= f GROUP BY ALL),
growth AS (
    SELECT g.d, coalesce(sum(n) FILTER (counts.d <= g.d) / nullif(sum(n) FILTER (counts.d < g.d), 0), 1) AS g
    FROM span, unnest(range(1, l - f + 1)) AS g(d), counts WHERE m <= l - g.d GROUP BY g.d
), months AS (SELECT m, sum(n)::BIGINT AS reported FROM counts GROUP BY m)
SELECT (m // 12)::INTEGER AS year, (m % 12 + 1)::INTEGER AS month, reported,
       reported * coalesce((SELECT product(g) FROM growth WHERE d > l - m), 1) AS expected
FROM months, span""")


def _year_shape(by_month: dict[int, int], first: int, start: int) -> list[float]:
    """Each calendar month's count against the average month, from the whole years
    before ``start``; 1 for all if there is none."""
    begin = start - (start - first) // YEAR * YEAR
    sums = [sum(by_month.get(m, 0) for m in range(begin, start) if m % YEAR == k) for k in range(YEAR)]
    return [YEAR * s / sum(sums) for s in sums] if sum(sums) else [1.0] * YEAR


def forecast_monthly_counts_by_area(curated: DataFrame, half_life: float = 12.0) -> DataFrame:
    """Each area's expected number of reports in the twelve months after the last one,
    and in the last twelve as forecast from what was known before them.

    A forecast is the area's recent level times the shape of the year. The level is an
    average in which a month weighs half as much as one ``half_life`` months later; the
    shape is taken from all areas together, as one area has too few reports to show it.
    ``incidents`` is the count itself, null for months to come. Rows without a report
    date or with an area that is no whole number are left out.
    """
    rows = curated.select(area_number("area").alias("area"), _month_number("date_rptd").alias("at"))
    counts = stored(rows.where("area is not null and at is not null").groupBy("area", "at").agg(F.count("*").alias("n")), "area-months")
    # One number for each calendar month since the first report.
    by_month = {r["at"]: r["n"] for r in counts.groupBy("at").agg(F.sum("n").alias("n")).collect()}
    first, last = min(by_month, default=0), max(by_month, default=0)

    levels, months = [], []
    for start in (last - YEAR + 1, last + 1):
        shape = _year_shape(by_month, first, start)
        weight = lambda at: 0.5 ** ((start - 1 - at) / half_life)
        whole = sum(weight(m) * shape[m % YEAR] for m in range(first, start))
        weighted = F.when(F.col("at") < start, F.col("n") * F.pow(F.lit(0.5), (F.lit(start - 1) - F.col("at")) / half_life))
        levels.append((F.coalesce(F.sum(weighted), F.lit(0.0)) / (whole or 1.0)).alias(f"level_{len(levels)}"))
        months += [(m, len(levels) - 1, shape[m % YEAR]) for m in range(max(first, start), start + YEAR)]
    each = F.array(*(F.struct(F.lit(m).alias("at"), (F.col(f"level_{i}") * share).alias("forecast")) for m, i, share in months))
    forecasts = counts.groupBy("area").agg(*levels).select("area", F.inline(each))
    known = F.when(F.col("at") <= last, F.coalesce("n", F.lit(0).cast("long")))
    day = F.make_date(F.expr(f"cast(at div {YEAR} as int)"), F.col("at") % YEAR + 1, F.lit(1))
    return forecasts.join(counts, ["area", "at"], "left").select("area", day.alias("month"), known.alias("incidents"), "forecast")
