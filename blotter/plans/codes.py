"""Counts by crime, modus-operandi, descent, victim and status codes, and by area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.codes import area_number, is_arrest, is_firearm, split_codes
from blotter.operators.lookups import label_codes
from blotter.operators.ranking import top_n_per_group
from blotter.plans.sqltext import AREA_NUMBER_SQL, over_curated


def descent_counts(curated: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows per exact victim descent code with the code's label (NULL if unlisted)."""
    counts = (
        curated.where(F.col("vict_descent").isNotNull())
        .groupBy("vict_descent")
        .agg(F.count(F.lit(1)).alias("crimes"))
    )
    return (
        label_codes(counts, labels, "vict_descent")
        .select("vict_descent", "victim_descent", "crimes")
        .orderBy(F.col("crimes").desc(), "vict_descent")
    )


def mocode_frequencies(curated: DataFrame) -> DataFrame:
    """Per modus-operandi code: occurrences over all rows, and rows holding it."""
    codes = split_codes("mocodes")
    per_row = F.transform(
        F.array_distinct(codes),
        lambda c: F.struct(c.alias("mocode"), F.size(F.filter(codes, lambda x: x == c)).alias("n")),
    )
    exploded = curated.select(F.explode(per_row).alias("m"))
    return exploded.groupBy(F.col("m.mocode").alias("mocode")).agg(
        F.sum("m.n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("incidents")
    )


def crime_code_mentions(curated: DataFrame) -> DataFrame:
    """Per crime code: rows listing it first, and places it fills as an
    additional code (crm_cd_2 to crm_cd_4)."""
    places = F.array(
        *[
            F.struct(F.col(c).alias("code"), F.lit(i == 1).alias("first"))
            for i, c in enumerate(("crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4"), start=1)
        ]
    )
    mentions = curated.select(F.explode(places).alias("m")).where(F.col("m.code").isNotNull())
    return mentions.groupBy(F.col("m.code").alias("crm_cd")).agg(
        F.count(F.when(F.col("m.first"), 1)).alias("primary"),
        F.count(F.when(~F.col("m.first"), 1)).alias("additional"),
    )


def _with_area(curated: DataFrame) -> DataFrame:
    return curated.withColumn("area", area_number("area")).where(F.col("area").isNotNull())


def top_crime_codes_per_area(curated: DataFrame, n: int = 5) -> DataFrame:
    """For each integer area, the ``n`` crime codes with the most rows,
    equal totals to the lower code text."""
    counts = _with_area(curated).groupBy("area", "crm_cd").agg(F.count(F.lit(1)).alias("crime_total"))
    order = [F.col("crime_total").desc(), F.col("crm_cd").asc()]
    return top_n_per_group(counts, ["area"], order, n).select("area", "rank", "crm_cd", "crime_total")


def victim_sex_by_crime(curated: DataFrame) -> DataFrame:
    """Rows per crime code and victim sex code (NULL when no victim)."""
    return curated.groupBy("crm_cd", "vict_sex").agg(F.count(F.lit(1)).alias("crime_total"))


def victim_age_by_descent(curated: DataFrame) -> DataFrame:
    """Per victim descent code: person victims (age 1 or more; 0 marks no
    person and negative ages are invalid), their mean and median age."""
    victims = curated.where(F.col("vict_descent").isNotNull() & (F.col("vict_age") >= 1))
    return victims.groupBy("vict_descent").agg(
        F.count(F.lit(1)).alias("victims"),
        F.avg("vict_age").alias("mean_age"),
        F.median("vict_age").alias("median_age"),
    )


def arrest_share_by_area_year(curated: DataFrame) -> DataFrame:
    """Per integer area and report year: rows, arrests and the arrest share."""
    rows = _with_area(curated).where(F.col("date_rptd").isNotNull())
    return (
        rows.groupBy("area", F.year("date_rptd").alias("year"))
        .agg(F.count(F.lit(1)).alias("incidents"), F.count(F.when(is_arrest(), 1)).alias("arrests"))
        .withColumn("arrest_share", F.col("arrests") / F.col("incidents"))
    )


def firearm_incidents_by_area_year(curated: DataFrame) -> DataFrame:
    """Firearm incidents per area (NULL for non-integer area texts) and report year."""
    rows = curated.where(is_firearm() & F.col("date_rptd").isNotNull())
    return rows.groupBy(area_number("area").alias("area"), F.year("date_rptd").alias("year")).agg(
        F.count(F.lit(1)).alias("crime_total")
    )


def area_name_conflicts(curated: DataFrame) -> DataFrame:
    """Integer areas whose rows carry two or more exact spellings of the area
    name, with the sorted distinct names. Names are de-duplicated by a
    shuffle on (area, name) before they are gathered per area."""
    names = (
        _with_area(curated)
        .where(F.col("area_name").isNotNull())
        .select("area", "area_name")
        .distinct()
    )
    listed = names.groupBy("area").agg(F.sort_array(F.collect_list("area_name")).alias("names"))
    return listed.select("area", "names", F.size("names").alias("name_count")).where(
        F.col("name_count") >= 2
    )


def distinct_area_count(curated: DataFrame) -> DataFrame:
    """Number of distinct exact area texts, NULL counting as one value."""
    has_null = F.coalesce(F.max(F.col("area").isNull().cast("int")), F.lit(0))
    return curated.agg((F.count_distinct("area") + has_null).cast("bigint").alias("areas"))


def duplicate_report_numbers(curated: DataFrame) -> DataFrame:
    """Report numbers on two or more curated rows, with their row counts."""
    return (
        curated.where(F.col("dr_no").isNotNull())
        .groupBy("dr_no")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") >= 2)
    )


DESCENT_COUNTS_SQL = over_curated(
    """SELECT c.vict_descent, l.victim_descent, count(*) AS crimes
FROM curated c LEFT JOIN descent_labels l ON c.vict_descent = l.vict_descent
WHERE c.vict_descent IS NOT NULL GROUP BY 1, 2 ORDER BY crimes DESC, c.vict_descent"""
)

MOCODE_FREQUENCIES_SQL = over_curated(
    """, codes AS (
    SELECT row_number() OVER () AS rid, unnest(regexp_split_to_array(mocodes, '\\s+')) AS mocode
    FROM curated WHERE mocodes IS NOT NULL)
SELECT mocode, count(*) AS occurrences, count(DISTINCT rid) AS incidents
FROM codes WHERE mocode <> '' GROUP BY 1"""
)

CRIME_CODE_MENTIONS_SQL = over_curated(
    """, places AS (
    SELECT crm_cd_1 AS code, 1 AS first FROM curated
    UNION ALL SELECT crm_cd_2, 0 FROM curated
    UNION ALL SELECT crm_cd_3, 0 FROM curated
    UNION ALL SELECT crm_cd_4, 0 FROM curated)
SELECT code AS crm_cd, count(*) FILTER (WHERE first = 1) AS "primary",
       count(*) FILTER (WHERE first = 0) AS additional
FROM places WHERE code IS NOT NULL GROUP BY 1"""
)

TOP_CRIME_CODES_PER_AREA_SQL = over_curated(
    f""", counts AS (
    SELECT {AREA_NUMBER_SQL} AS area, crm_cd, count(*) AS crime_total
    FROM curated WHERE {AREA_NUMBER_SQL} IS NOT NULL GROUP BY 1, 2),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY area ORDER BY crime_total DESC, crm_cd) AS INTEGER) AS rank
    FROM counts)
SELECT area, rank, crm_cd, crime_total FROM ranked WHERE rank <= 5"""
)

VICTIM_SEX_BY_CRIME_SQL = over_curated(
    "SELECT crm_cd, vict_sex, count(*) AS crime_total FROM curated GROUP BY 1, 2"
)

ARREST_SHARE_BY_AREA_YEAR_SQL = over_curated(
    f"""SELECT {AREA_NUMBER_SQL} AS area, CAST(year(date_rptd) AS INTEGER) AS year, count(*) AS incidents,
       count(*) FILTER (WHERE upper(trim(status)) IN ('AA', 'JA')) AS arrests,
       count(*) FILTER (WHERE upper(trim(status)) IN ('AA', 'JA')) / count(*) AS arrest_share
FROM curated WHERE date_rptd IS NOT NULL AND {AREA_NUMBER_SQL} IS NOT NULL GROUP BY 1, 2"""
)

FIREARM_INCIDENTS_BY_AREA_YEAR_SQL = over_curated(
    f"""SELECT {AREA_NUMBER_SQL} AS area, CAST(year(date_rptd) AS INTEGER) AS year, count(*) AS crime_total
FROM curated WHERE starts_with(weapon_used_cd, '1') AND date_rptd IS NOT NULL GROUP BY 1, 2"""
)

AREA_NAME_CONFLICTS_SQL = over_curated(
    f"""SELECT {AREA_NUMBER_SQL} AS area, list_sort(list(DISTINCT area_name)) AS names,
       CAST(count(DISTINCT area_name) AS INTEGER) AS name_count
FROM curated WHERE {AREA_NUMBER_SQL} IS NOT NULL AND area_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT area_name) >= 2"""
)

DISTINCT_AREA_COUNT_SQL = over_curated(
    """SELECT count(DISTINCT area) + max(CASE WHEN area IS NULL THEN 1 ELSE 0 END) AS areas FROM curated"""
)

DUPLICATE_REPORT_NUMBERS_SQL = over_curated(
    """SELECT dr_no, count(*) AS row_count FROM curated WHERE dr_no IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2"""
)
