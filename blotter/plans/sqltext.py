"""Shared pieces of the reports' SQL text."""

from __future__ import annotations

from blotter.operators.curation import CURATED_INCIDENTS_SQL

# SQL CASE for the part of the day of time_occ, matching functions.clock.
DAY_PART_SQL = """CASE
    WHEN regexp_full_match(time_occ, '[+-]?[0-9]+') THEN
        CASE WHEN TRY_CAST(time_occ AS BIGINT) BETWEEN 500 AND 1159 THEN 'morning'
             WHEN TRY_CAST(time_occ AS BIGINT) BETWEEN 1200 AND 1659 THEN 'afternoon'
             WHEN TRY_CAST(time_occ AS BIGINT) BETWEEN 1700 AND 2059 THEN 'night'
             WHEN TRY_CAST(time_occ AS BIGINT) BETWEEN 2100 AND 2359 THEN 'midnight'
             WHEN TRY_CAST(time_occ AS BIGINT) BETWEEN 0 AND 459 THEN 'midnight'
             ELSE 'NA' END
    ELSE 'NA' END"""

# SQL for the integer value of the area text, matching functions.codes.area_number.
AREA_NUMBER_SQL = (
    "CASE WHEN regexp_full_match(area, '[+-]?[0-9]+') THEN TRY_CAST(area AS INTEGER) END"
)


def over_curated(body: str) -> str:
    """Prefix a query with the curated incidents as the CTE ``curated``."""
    return f"WITH curated AS ({CURATED_INCIDENTS_SQL})\n{body}"
