"""Code tables drawn from the flat incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Code type, code column and description column.
CODE_COLUMNS = (
    ("crime", "crm_cd", "crm_cd_desc"),
    ("premise", "premis_cd", "premis_desc"),
    ("weapon", "weapon_used_cd", "weapon_desc"),
    ("status", "status", "status_desc"),
)


def incident_code_tables(curated: DataFrame) -> DataFrame:
    """One row per code type and code: its incidents, the description most of
    them carry (ties to the lower text, NULL if none has one) and how many
    different descriptions occur. Codes ignore case and surrounding spaces.

    Incidents are first counted per code and description, so the ranking sees
    one row per spelling, however common a code is.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(kind).alias("code_type"),
                F.upper(F.trim(code)).alias("code"),
                F.col(description).alias("description"),
            )
            for kind, code, description in CODE_COLUMNS
        ]
    )
    spellings = (
        curated.select(F.inline(entries))
        .where(F.col("code").isNotNull())
        .groupBy("code_type", "code", "description")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = Window.partitionBy("code_type", "code").orderBy(
        F.col("description").isNull(), F.desc("n"), F.asc("description")
    )
    ranked = spellings.withColumn("rank", F.row_number().over(best))
    return ranked.groupBy("code_type", "code").agg(
        F.max(F.when(F.col("rank") == 1, F.col("description"))).alias("description"),
        F.sum("n").alias("incidents"),
        F.count("description").alias("descriptions"),
    )


def without_descriptions(curated: DataFrame) -> DataFrame:
    """Curated incidents without the descriptions that the code tables hold."""
    return curated.drop(*[description for _, _, description in CODE_COLUMNS])
