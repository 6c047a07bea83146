"""Data-quality reports: table profile, preview, validity checks on the raw
extracts, and rows published in both extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import schemas
from blotter.functions.clock import day_part
from blotter.functions.codes import is_located
from blotter.functions.dates import parse_date_text
from blotter.operators.curation import parse_extract
from blotter.plans.sqltext import DAY_PART_SQL, over_curated

# Validity checks of raw rows, in report order.
CHECKS = (
    "no_number",
    "bad_report_date",
    "bad_occurrence_date",
    "bad_time",
    "no_location",
    "unknown_descent",
)


def profile_table(spark: SparkSession, table: DataFrame) -> DataFrame:
    """One row per column: its name, simple type name and the table's row count."""
    types = spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in table.schema.fields],
        "column_name string, data_type string",
    )
    total = table.agg(F.count(F.lit(1)).alias("row_count"))
    return types.crossJoin(total).select("column_name", "data_type", "row_count")


def preview(curated: DataFrame, n: int = 20, hide=schemas.EXTRA_CRIME_CODE_COLUMNS) -> DataFrame:
    """The first ``n`` rows ordered by every column in table order, NULLs
    first, without the ``hide`` columns. Each task keeps only its first ``n``."""
    order = [F.col(c).asc_nulls_first() for c in curated.columns]
    return curated.orderBy(*order).limit(n).drop(*hide)


def _flags(raw: DataFrame, labels: DataFrame) -> DataFrame:
    known = labels.select("vict_descent").distinct()
    known = known.select(F.col("vict_descent").alias("_code"), F.lit(True).alias("_known"))
    rows = raw.join(known, raw["vict_descent"] == known["_code"], "left")
    d = F.col("dr_no")
    return rows.select(
        "extract",
        (d.isNull() | (d == "")).alias("no_number"),
        parse_date_text("date_rptd").isNull().alias("bad_report_date"),
        parse_date_text("date_occ").isNull().alias("bad_occurrence_date"),
        (day_part("time_occ") == "NA").alias("bad_time"),
        (~is_located()).alias("no_location"),
        (F.col("vict_descent").isNotNull() & F.col("_known").isNull()).alias("unknown_descent"),
    )


def validate_extracts(extracts: dict[str, DataFrame], labels: DataFrame) -> DataFrame:
    """Per raw extract and check: failing rows and all rows (repeats included).

    ``extracts`` maps an extract name to its raw rows. One aggregation pass
    counts every check; the six counts are then unpivoted to rows.
    """
    tagged = [df.withColumn("extract", F.lit(name)) for name, df in extracts.items()]
    flags = _flags(reduce(DataFrame.unionByName, tagged), labels)
    sums = flags.groupBy("extract").agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count(F.when(F.col(c), 1)).alias(c) for c in CHECKS],
    )
    # Every extract reports all checks, even one with no rows.
    names = flags.sparkSession.createDataFrame([(n,) for n in extracts], "extract string")
    sums = names.join(sums, "extract", "left").na.fill(0)
    long = sums.unpivot(["extract", "total_rows"], list(CHECKS), "check", "failing_rows")
    return long.select("extract", "check", "failing_rows", "total_rows")


def unreadable_report_dates(extracts: dict[str, DataFrame]) -> DataFrame:
    """Raw rows whose report date cannot be read, unchanged, tagged with their extract."""
    tagged = [
        df.where(parse_date_text("date_rptd").isNull()).withColumn("extract", F.lit(name))
        for name, df in extracts.items()
    ]
    return reduce(DataFrame.unionByName, tagged)


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Write quarantined raw rows to a new folder, one partition per extract."""
    rows.write.mode("errorifexists").partitionBy("extract").parquet(path)


def overlap_by_month(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Distinct parsed rows found in both extracts (all columns equal, NULLs
    equal), counted per report year and month (NULL date: NULL year and month)."""
    both = parse_extract(older).intersect(parse_extract(newer))
    d = F.col("date_rptd")
    return both.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.count(F.lit(1)).alias("rows")
    )


PROFILE_INCIDENTS_SQL = over_curated(
    """, n AS (SELECT count(*) AS row_count FROM curated)
SELECT column_name, data_type, row_count FROM (VALUES
    ('dr_no', 'string'), ('time_occ', 'string'), ('area', 'string'), ('area_name', 'string'),
    ('rpt_dist_no', 'string'), ('part_1_2', 'string'), ('crm_cd', 'string'), ('crm_cd_desc', 'string'),
    ('mocodes', 'string'), ('vict_age', 'int'), ('vict_sex', 'string'), ('vict_descent', 'string'),
    ('premis_cd', 'string'), ('premis_desc', 'string'), ('weapon_used_cd', 'string'),
    ('weapon_desc', 'string'), ('status', 'string'), ('status_desc', 'string'), ('crm_cd_1', 'string'),
    ('crm_cd_2', 'string'), ('crm_cd_3', 'string'), ('crm_cd_4', 'string'), ('location', 'string'),
    ('cross_street', 'string'), ('lat', 'double'), ('lon', 'double'), ('date_rptd', 'date'),
    ('date_occ', 'date')) AS t(column_name, data_type), n"""
)

PREVIEW_INCIDENTS_SQL = over_curated(
    """SELECT dr_no, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes,
       vict_age, vict_sex, vict_descent, premis_cd, premis_desc, weapon_used_cd, weapon_desc,
       status, status_desc, location, cross_street, lat, lon, date_rptd, date_occ
FROM curated
ORDER BY dr_no NULLS FIRST, time_occ NULLS FIRST, area NULLS FIRST, area_name NULLS FIRST,
         rpt_dist_no NULLS FIRST, part_1_2 NULLS FIRST, crm_cd NULLS FIRST, crm_cd_desc NULLS FIRST,
         mocodes NULLS FIRST, vict_age NULLS FIRST, vict_sex NULLS FIRST, vict_descent NULLS FIRST,
         premis_cd NULLS FIRST, premis_desc NULLS FIRST, weapon_used_cd NULLS FIRST,
         weapon_desc NULLS FIRST, status NULLS FIRST, status_desc NULLS FIRST, crm_cd_1 NULLS FIRST,
         crm_cd_2 NULLS FIRST, crm_cd_3 NULLS FIRST, crm_cd_4 NULLS FIRST, location NULLS FIRST,
         cross_street NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, date_rptd NULLS FIRST,
         date_occ NULLS FIRST
LIMIT 20"""
)

_PARSED_SQL = """SELECT dr_no, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd,
       crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc,
       weapon_used_cd, weapon_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3,
       crm_cd_4, location, cross_street, lat, lon,
       CASE WHEN regexp_full_match(date_rptd, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [AP]M')
            THEN CAST(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS date_rptd,
       CASE WHEN regexp_full_match(date_occ, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [AP]M')
            THEN CAST(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS date_occ
FROM {table}"""

EXTRACT_OVERLAP_BY_MONTH_SQL = f"""WITH both_extracts AS (
    {_PARSED_SQL.format(table="crime_2010_2019")}
    INTERSECT
    {_PARSED_SQL.format(table="crime_2020_on")})
SELECT CAST(year(date_rptd) AS INTEGER) AS year, CAST(month(date_rptd) AS INTEGER) AS month,
       count(*) AS rows
FROM both_extracts GROUP BY 1, 2"""

_RAW_CHECKS_SQL = """SELECT '{table}' AS extract,
       count(*) AS total_rows,
       count(*) FILTER (WHERE dr_no IS NULL OR dr_no = '') AS no_number,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(date_rptd, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [AP]M')
                                 AND try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL, false)) AS bad_report_date,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(date_occ, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [AP]M')
                                 AND try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL, false)) AS bad_occurrence_date,
       count(*) FILTER (WHERE ({day_part}) = 'NA') AS bad_time,
       count(*) FILTER (WHERE lat IS NULL OR lon IS NULL OR lat = 0 OR lon = 0) AS no_location,
       count(*) FILTER (WHERE vict_descent IS NOT NULL
                          AND vict_descent NOT IN (SELECT vict_descent FROM descent_labels)) AS unknown_descent
FROM {table}"""

VALIDATE_RAW_EXTRACTS_SQL = f"""WITH sums AS (
    {_RAW_CHECKS_SQL.format(table="crime_2010_2019", day_part=DAY_PART_SQL)}
    UNION ALL
    {_RAW_CHECKS_SQL.format(table="crime_2020_on", day_part=DAY_PART_SQL)})
SELECT extract, "check", failing_rows, total_rows FROM sums
UNPIVOT (failing_rows FOR "check" IN
    (no_number, bad_report_date, bad_occurrence_date, bad_time, no_location, unknown_descent))"""
