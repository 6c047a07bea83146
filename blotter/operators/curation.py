"""Curation: raw extracts to one typed table without fully repeated rows.

Both date texts are parsed to calendar dates first, and only then are rows
that agree in all 28 columns collapsed, so copies that differ only in the
clock time of a date count once while amended reports (same number, other
values) stay. The result does not depend on which extract a row came from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from blotter import schemas
from blotter.functions.dates import parse_date_text

# Partition column of a stored curated table: year and month of the report
# date as a number such as 201912.
MONTH_COLUMN = "report_month"


def parse_extract(raw: DataFrame) -> DataFrame:
    """Raw extract rows in curated column order with both dates parsed."""
    others = [c for c in schemas.RAW_EXTRACT_SCHEMA.fieldNames() if c not in schemas.DATE_COLUMNS]
    dates = [parse_date_text(c).alias(c) for c in schemas.DATE_COLUMNS]
    return raw.select(*others, *dates)


def curate(*extracts: DataFrame) -> DataFrame:
    """One row per distinct parsed row of all extracts (NULLs compare equal).

    The de-duplication is one hash aggregation over all columns; partial
    aggregation before the shuffle removes copies that sit in one file split.
    """
    parsed = [parse_extract(e) for e in extracts]
    return reduce(DataFrame.unionByName, parsed).distinct()


def write_curated(curated: DataFrame, path: str) -> None:
    """Store a curated table as Parquet; fails if ``path`` already exists."""
    curated.write.mode("errorifexists").parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a stored curated table kept by month; empty if none yet."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], schemas.CURATED_SCHEMA)
    return stored.select(*schemas.CURATED_COLUMNS)


def _month() -> Column:
    return F.year("date_rptd") * 100 + F.month("date_rptd")


def refresh_curated(spark: SparkSession, path: str, extract: DataFrame) -> DataFrame:
    """Upsert one published extract into the curated table stored at ``path``.

    Rows of the extract are parsed as in :func:`curate`; only distinct rows not
    yet stored (equal in all columns, NULLs equal) are appended. Rows are always
    compared by content, so an extract published again with more rows adds just
    those, and running a refresh again, also after a stop, adds only what is
    missing. The table is kept by report month: equal rows share it, so only the
    months of the extract are read. Returns the stored table after the refresh.
    """
    new = curate(extract).withColumn(MONTH_COLUMN, _month()).checkpoint(eager=True)
    months = [r[0] for r in new.select(MONTH_COLUMN).distinct().collect()]
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        added = new
    else:
        month = F.col(MONTH_COLUMN)
        same_months = stored.where(month.isin([m for m in months if m is not None]) | month.isNull())
        added = new.exceptAll(same_months.select(*new.columns))
    added.hint("rebalance", MONTH_COLUMN).write.mode("append").partitionBy(MONTH_COLUMN).parquet(path)
    return read_stored(spark, path)


# The curated table in SQL that DuckDB and Spark both run, over the two
# extracts registered as views under their table names.
CURATED_INCIDENTS_SQL = """
SELECT DISTINCT dr_no, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd,
       crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc,
       weapon_used_cd, weapon_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3,
       crm_cd_4, location, cross_street, lat, lon,
       CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M')
            THEN CAST(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS date_rptd,
       CASE WHEN regexp_full_match(date_occ, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M')
            THEN CAST(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS date_occ
FROM (SELECT * FROM crime_2010_2019 UNION ALL SELECT * FROM crime_2020_on) AS raw
"""
