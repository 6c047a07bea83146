"""ZIP codes by median income, and victim descent in the poorest and richest.

A candidate ZIP appears both in the reverse geocodes (as ``zipcode``) and in
the income table (as ``zip``, same exact text) with a readable income; its
income is the lowest readable figure published for it. Candidates are ranked
in one task, which holds one row per ZIP.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.codes import money_amount
from blotter.operators.lookups import join_on_point, label_codes
from blotter.plans.sqltext import over_curated


def zip_income_amounts(incomes: DataFrame) -> DataFrame:
    """Every income row with its text read as an amount (NULL if unreadable)."""
    return incomes.select(
        "zip",
        "community",
        "estimated_median_income",
        money_amount("estimated_median_income").alias("income"),
    )


def _lowest_income(incomes: DataFrame) -> DataFrame:
    amounts = zip_income_amounts(incomes).where(F.col("income").isNotNull())
    return amounts.groupBy("zip").agg(F.min("income").alias("income"))


def candidate_zips(geocodes: DataFrame, incomes: DataFrame) -> DataFrame:
    """ZIPs with geocoded points and a readable income: zip, income."""
    lowest = _lowest_income(incomes)
    geo_zips = geocodes.select(F.col("zipcode").alias("zip")).distinct()
    return geo_zips.join(lowest, "zip")


def zip_income_ranking(geocodes: DataFrame, incomes: DataFrame) -> DataFrame:
    """Candidate ZIPs ranked from poorest (1) to richest; equal incomes go
    to the lower ZIP text."""
    w = Window.orderBy(F.col("income").asc(), F.col("zip").asc())
    return candidate_zips(geocodes, incomes).select(
        "zip", "income", F.row_number().over(w).alias("income_rank")
    )


def income_extreme_zips(geocodes: DataFrame, incomes: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` poorest and ``k`` richest candidates by side and position;
    with fewer than 2k candidates a ZIP can be on both sides."""
    cands = candidate_zips(geocodes, incomes)
    poorest = F.row_number().over(Window.orderBy(F.col("income").asc(), F.col("zip").asc()))
    richest = F.row_number().over(Window.orderBy(F.col("income").desc(), F.col("zip").asc()))
    sides = cands.select("zip", "income", poorest.alias("p"), richest.alias("r"))
    return (
        sides.where(F.col("p") <= k)
        .select(F.lit("poorest").alias("side"), F.col("p").alias("position"), "zip", "income")
        .unionByName(
            sides.where(F.col("r") <= k).select(
                F.lit("richest").alias("side"), F.col("r").alias("position"), "zip", "income"
            )
        )
    )


def _selected_points(geocodes: DataFrame, incomes: DataFrame, k: int) -> DataFrame:
    """Geocoded points of the selected ZIPs with their weight: selections of
    the ZIP times income rows published for it, summed over geocode rows."""
    selected = income_extreme_zips(geocodes, incomes, k).groupBy("zip").agg(
        F.count(F.lit(1)).alias("picks")
    )
    rows_per_zip = incomes.groupBy("zip").agg(F.count(F.lit(1)).alias("income_rows"))
    weights = selected.join(rows_per_zip, "zip").select(
        F.col("zip").alias("zipcode"), (F.col("picks") * F.col("income_rows")).alias("w")
    )
    return (
        geocodes.join(F.broadcast(weights), "zipcode")
        .groupBy("lat", "lon")
        .agg(F.sum("w").alias("w"))
    )


def _descents(curated: DataFrame, year: int | None) -> DataFrame:
    rows = curated.where(F.col("vict_descent").isNotNull())
    if year is not None:
        rows = rows.where(F.year("date_rptd") == year)
    return rows


def descent_by_income_extremes(
    curated: DataFrame,
    geocodes: DataFrame,
    incomes: DataFrame,
    labels: DataFrame,
    k: int = 3,
    year: int | None = None,
) -> DataFrame:
    """Victim descent counts of incidents at points of the ``k`` poorest and
    ``k`` richest ZIPs, pooled. An incident counts once per matching geocode
    row, income row of its ZIP and selection, so repeated rows multiply.

    Incidents are first counted per (point, descent), so a busy block costs
    one row per task before the join to the selected points.
    """
    per_point = _descents(curated, year).groupBy("lat", "lon", "vict_descent").agg(
        F.count(F.lit(1)).alias("c")
    )
    return descents_of_points(per_point, geocodes, incomes, labels, k)


def descents_of_points(
    per_point: DataFrame, geocodes: DataFrame, incomes: DataFrame, labels: DataFrame, k: int = 3
) -> DataFrame:
    """As :func:`descent_by_income_extremes`, from the incidents ``c`` of each
    point (``lat``, ``lon``) and descent."""
    joined = per_point.join(_selected_points(geocodes, incomes, k), ["lat", "lon"])
    counts = joined.groupBy("vict_descent").agg(F.sum(F.col("c") * F.col("w")).alias("crimes"))
    return (
        label_codes(counts, labels, "vict_descent")
        .select("vict_descent", "victim_descent", "crimes")
        .orderBy(F.col("crimes").desc(), "vict_descent")
    )


def descent_by_income_extremes_once(
    curated: DataFrame,
    geocodes: DataFrame,
    incomes: DataFrame,
    labels: DataFrame,
    k: int = 3,
) -> DataFrame:
    """As :func:`descent_by_income_extremes`, but each report number counts
    once per descent it carries however many rows it matches; rows without
    a number count once each."""
    zips = income_extreme_zips(geocodes, incomes, k).select(F.col("zip").alias("zipcode")).distinct()
    points = geocodes.join(F.broadcast(zips), "zipcode").select("lat", "lon").distinct()
    matched = join_on_point(_descents(curated, None), points, "left_semi")
    counts = matched.groupBy("vict_descent").agg(
        (F.count_distinct("dr_no") + F.count(F.when(F.col("dr_no").isNull(), 1))).alias("crimes")
    )
    return (
        label_codes(counts, labels, "vict_descent")
        .select("vict_descent", "victim_descent", "crimes")
        .orderBy(F.col("crimes").desc(), "vict_descent")
    )


def incidents_by_income_decile(
    curated: DataFrame, geocodes: DataFrame, incomes: DataFrame, tiles: int = 10
) -> DataFrame:
    """Incidents located in each tenth of candidate ZIPs ordered by income:
    ZIPs, matched incidents, lowest and highest income per decile."""
    ranked = zip_income_ranking(geocodes, incomes)
    n = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    deciles = ranked.select(
        "zip",
        "income",
        (F.floor((F.col("income_rank") - 1) * tiles / n) + 1).cast("int").alias("decile"),
    )
    per_point = curated.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("c"))
    point_zips = geocodes.select("lat", "lon", F.col("zipcode").alias("zip")).distinct()
    per_zip = (
        per_point.join(point_zips, ["lat", "lon"]).groupBy("zip").agg(F.sum("c").alias("incidents"))
    )
    return (
        deciles.join(per_zip, "zip", "left")
        .groupBy("decile")
        .agg(
            F.count(F.lit(1)).alias("zips"),
            F.coalesce(F.sum("incidents"), F.lit(0)).cast("bigint").alias("incidents"),
            F.min("income").alias("min_income"),
            F.max("income").alias("max_income"),
        )
    )


def zip_coverage_gaps(geocodes: DataFrame, incomes: DataFrame) -> DataFrame:
    """ZIP texts found in only one of the two tables: ``no_income`` for one with
    points but no income row, ``no_points`` for the reverse."""
    geo = geocodes.select(F.col("zipcode").alias("zip")).distinct()
    inc = incomes.select("zip").where(F.col("zip").isNotNull()).distinct()
    only_geo = geo.join(inc, "zip", "left_anti").select("zip", F.lit("no_income").alias("gap"))
    only_inc = inc.join(geo, "zip", "left_anti").select(
        "zip", F.lit("no_points").alias("gap")
    )
    return only_geo.unionByName(only_inc)


_CANDIDATES_SQL = """candidates AS (
    SELECT i.zip, min(TRY_CAST(regexp_extract(regexp_replace(i.estimated_median_income, '[$,]', '', 'g'), '^[0-9]+([.][0-9]{1,2})?$') AS DECIMAL(18,2))) AS income
    FROM zip_incomes i
    WHERE i.zip IN (SELECT zipcode FROM reverse_geocodes)
      AND TRY_CAST(regexp_extract(regexp_replace(i.estimated_median_income, '[$,]', '', 'g'), '^[0-9]+([.][0-9]{1,2})?$') AS DECIMAL(18,2)) IS NOT NULL
    GROUP BY i.zip),
extremes AS (
    SELECT 'poorest' AS side, CAST(row_number() OVER (ORDER BY income, zip) AS INTEGER) AS position, zip, income
    FROM candidates QUALIFY position <= 3
    UNION ALL
    SELECT 'richest', CAST(row_number() OVER (ORDER BY income DESC, zip) AS INTEGER), zip, income
    FROM candidates QUALIFY row_number() OVER (ORDER BY income DESC, zip) <= 3)"""

INCOME_EXTREME_ZIPS_SQL = f"WITH {_CANDIDATES_SQL}\nSELECT side, position, zip, income FROM extremes"

ZIP_INCOME_RANKING_SQL = f"""WITH {_CANDIDATES_SQL}
SELECT zip, income, CAST(row_number() OVER (ORDER BY income, zip) AS INTEGER) AS income_rank
FROM candidates"""

ZIP_INCOME_AMOUNTS_SQL = """SELECT zip, community, estimated_median_income,
       TRY_CAST(regexp_extract(regexp_replace(estimated_median_income, '[$,]', '', 'g'), '^[0-9]+([.][0-9]{1,2})?$') AS DECIMAL(18,2)) AS income
FROM zip_incomes"""

_DESCENT_BY_EXTREMES_BODY = """
SELECT c.vict_descent, l.victim_descent, count(*) AS crimes
FROM curated c
JOIN reverse_geocodes g ON c.lat = g.lat AND c.lon = g.lon
JOIN zip_incomes i ON i.zip = g.zipcode
JOIN extremes e ON e.zip = i.zip
LEFT JOIN descent_labels l ON l.vict_descent = c.vict_descent
WHERE c.vict_descent IS NOT NULL {year_filter}
GROUP BY 1, 2 ORDER BY crimes DESC, c.vict_descent"""

DESCENT_BY_INCOME_EXTREMES_SQL = over_curated(
    f", {_CANDIDATES_SQL}" + _DESCENT_BY_EXTREMES_BODY.format(year_filter="")
)

DESCENT_BY_INCOME_EXTREMES_IN_YEAR_SQL = over_curated(
    f", {_CANDIDATES_SQL}"
    + _DESCENT_BY_EXTREMES_BODY.format(year_filter="AND year(c.date_rptd) = 2015")
)

DESCENT_BY_INCOME_EXTREMES_ONCE_SQL = over_curated(
    f""", {_CANDIDATES_SQL},
matched AS (
    SELECT c.dr_no, c.vict_descent FROM curated c
    WHERE c.vict_descent IS NOT NULL AND EXISTS (
        SELECT 1 FROM reverse_geocodes g JOIN extremes e ON e.zip = g.zipcode
        WHERE g.lat = c.lat AND g.lon = c.lon))
SELECT m.vict_descent, l.victim_descent,
       count(DISTINCT m.dr_no) + count(*) FILTER (WHERE m.dr_no IS NULL) AS crimes
FROM matched m LEFT JOIN descent_labels l ON l.vict_descent = m.vict_descent
GROUP BY 1, 2 ORDER BY crimes DESC, m.vict_descent"""
)

INCIDENTS_BY_INCOME_DECILE_SQL = over_curated(
    f""", {_CANDIDATES_SQL},
ranked AS (
    SELECT zip, income,
           CAST(floor((row_number() OVER (ORDER BY income, zip) - 1) * 10 / count(*) OVER ()) + 1 AS INTEGER) AS decile
    FROM candidates),
per_zip AS (
    SELECT g.zip, count(*) AS incidents
    FROM curated c JOIN (SELECT DISTINCT lat, lon, zipcode AS zip FROM reverse_geocodes) g
      ON c.lat = g.lat AND c.lon = g.lon
    GROUP BY 1)
SELECT decile, count(*) AS zips, CAST(coalesce(sum(p.incidents), 0) AS BIGINT) AS incidents,
       min(income) AS min_income, max(income) AS max_income
FROM ranked r LEFT JOIN per_zip p ON p.zip = r.zip GROUP BY 1"""
)
