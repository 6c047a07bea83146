"""Incidents by part of the day of occurrence.

Parts come from ``time_occ`` read as an integer HHmm value (see
:data:`blotter.functions.clock.DAY_PARTS`); anything else takes a fallback
label, 'NA' here and 'bad-data' in the text-export variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.clock import day_part
from blotter.functions.codes import area_number, is_firearm
from blotter.plans.sqltext import AREA_NUMBER_SQL, DAY_PART_SQL, over_curated
from blotter.sources.files import field_at

# Premise description of street incidents, compared exactly.
STREET = "STREET"


def _street(curated: DataFrame, premise: str) -> DataFrame:
    return curated.where(F.col("premis_desc") == premise)


def _count(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("crime_total"))


def street_day_parts(curated: DataFrame, premise: str = STREET, other: str = "NA") -> DataFrame:
    """Street incidents per part of the day, largest first."""
    rows = _street(curated, premise).select(day_part("time_occ", other=other).alias("day_part"))
    return _count(rows, "day_part").orderBy(F.col("crime_total").desc(), "day_part")


def street_day_parts_by_year(curated: DataFrame, premise: str = STREET) -> DataFrame:
    """Street incidents per report year and part of the day."""
    rows = _street(curated, premise).where(F.col("date_rptd").isNotNull())
    return _count(
        rows, F.year("date_rptd").alias("year"), day_part("time_occ").alias("day_part")
    )


def day_part_by_area(curated: DataFrame, premise: str = STREET) -> DataFrame:
    """Street incidents per integer area (NULL for other area texts) and part of the day."""
    rows = _street(curated, premise)
    return _count(rows, area_number("area").alias("area"), day_part("time_occ").alias("day_part"))


def day_part_by_premise(curated: DataFrame) -> DataFrame:
    """All incidents per exact premise description and part of the day."""
    return _count(curated, "premis_desc", day_part("time_occ").alias("day_part"))


def firearm_share_by_day_part(curated: DataFrame) -> DataFrame:
    """Per part of the day: all incidents, firearm incidents and their share."""
    firearm = F.count(F.when(is_firearm(), 1))
    return (
        curated.groupBy(day_part("time_occ").alias("day_part"))
        .agg(F.count(F.lit(1)).alias("incidents"), firearm.alias("firearm"))
        .withColumn("firearm_share", F.col("firearm") / F.col("incidents"))
    )


def street_day_parts_from_text(
    fields: DataFrame,
    column: str = "fields",
    premise: str = STREET,
    premise_field: int = 13,
    time_field: int = 1,
    other: str = "bad-data",
    groups: int = 4,
) -> DataFrame:
    """Street incidents by part of day from split text lines (see
    :func:`blotter.sources.files.read_delimited_text`): the ``groups`` largest
    groups, equal totals by label. Lines too short to hold the premise drop."""
    rows = fields.where(field_at(column, premise_field) == premise)
    parts = rows.select(day_part(field_at(column, time_field), other=other).alias("day_part"))
    return _count(parts, "day_part").orderBy(F.col("crime_total").desc(), "day_part").limit(groups)


STREET_DAY_PARTS_SQL = over_curated(
    f"""SELECT {DAY_PART_SQL} AS day_part, count(*) AS crime_total
FROM curated WHERE premis_desc = 'STREET' GROUP BY 1 ORDER BY crime_total DESC, day_part"""
)

STREET_DAY_PARTS_BY_YEAR_SQL = over_curated(
    f"""SELECT CAST(year(date_rptd) AS INTEGER) AS year, {DAY_PART_SQL} AS day_part, count(*) AS crime_total
FROM curated WHERE premis_desc = 'STREET' AND date_rptd IS NOT NULL GROUP BY 1, 2"""
)

DAY_PART_BY_AREA_SQL = over_curated(
    f"""SELECT {AREA_NUMBER_SQL} AS area, {DAY_PART_SQL} AS day_part, count(*) AS crime_total
FROM curated WHERE premis_desc = 'STREET' GROUP BY 1, 2"""
)

DAY_PART_BY_PREMISE_SQL = over_curated(
    f"""SELECT premis_desc, {DAY_PART_SQL} AS day_part, count(*) AS crime_total
FROM curated GROUP BY 1, 2"""
)

FIREARM_SHARE_BY_DAY_PART_SQL = over_curated(
    f"""SELECT {DAY_PART_SQL} AS day_part, count(*) AS incidents,
       count(*) FILTER (WHERE starts_with(weapon_used_cd, '1')) AS firearm,
       count(*) FILTER (WHERE starts_with(weapon_used_cd, '1')) / count(*) AS firearm_share
FROM curated GROUP BY 1"""
)

STREET_DAY_PARTS_TEXT_SQL = over_curated(
    f"""SELECT replace({DAY_PART_SQL}, 'NA', 'bad-data') AS day_part, count(*) AS crime_total
FROM curated WHERE premis_desc = 'STREET' GROUP BY 1 ORDER BY crime_total DESC, day_part LIMIT 4"""
)
