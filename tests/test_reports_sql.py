"""Reports that SQL can state, compared with the same SQL run in DuckDB."""

from __future__ import annotations

import pytest

from blotter import jobs
from blotter.plans import codes, dayparts, geocoding, income, quality
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    ("profile_incidents", quality.PROFILE_INCIDENTS_SQL),
    ("preview_incidents", quality.PREVIEW_INCIDENTS_SQL),
    ("validate_raw_extracts", quality.VALIDATE_RAW_EXTRACTS_SQL),
    ("extract_overlap_by_month", quality.EXTRACT_OVERLAP_BY_MONTH_SQL),
    ("duplicate_report_numbers", codes.DUPLICATE_REPORT_NUMBERS_SQL),
    ("distinct_area_count", codes.DISTINCT_AREA_COUNT_SQL),
    ("area_name_conflicts", codes.AREA_NAME_CONFLICTS_SQL),
    ("street_day_parts", dayparts.STREET_DAY_PARTS_SQL),
    ("street_day_parts_text", dayparts.STREET_DAY_PARTS_TEXT_SQL),
    ("street_day_parts_by_year", dayparts.STREET_DAY_PARTS_BY_YEAR_SQL),
    ("day_part_by_area", dayparts.DAY_PART_BY_AREA_SQL),
    ("day_part_by_premise", dayparts.DAY_PART_BY_PREMISE_SQL),
    ("firearm_share_by_day_part", dayparts.FIREARM_SHARE_BY_DAY_PART_SQL),
    ("descent_counts", codes.DESCENT_COUNTS_SQL),
    ("mocode_frequencies", codes.MOCODE_FREQUENCIES_SQL),
    ("crime_code_mentions", codes.CRIME_CODE_MENTIONS_SQL),
    ("top_crime_codes_per_area", codes.TOP_CRIME_CODES_PER_AREA_SQL),
    ("victim_sex_by_crime", codes.VICTIM_SEX_BY_CRIME_SQL),
    ("arrest_share_by_area_year", codes.ARREST_SHARE_BY_AREA_YEAR_SQL),
    ("firearm_incidents_by_area_year", codes.FIREARM_INCIDENTS_BY_AREA_YEAR_SQL),
    ("zip_income_amounts", income.ZIP_INCOME_AMOUNTS_SQL),
    ("zip_income_ranking", income.ZIP_INCOME_RANKING_SQL),
    ("income_extreme_zips", income.INCOME_EXTREME_ZIPS_SQL),
    ("descent_by_income_extremes", income.DESCENT_BY_INCOME_EXTREMES_SQL),
    ("descent_by_income_extremes_once", income.DESCENT_BY_INCOME_EXTREMES_ONCE_SQL),
    ("descent_by_income_extremes_in_year", income.DESCENT_BY_INCOME_EXTREMES_IN_YEAR_SQL),
    ("incidents_by_income_decile", income.INCIDENTS_BY_INCOME_DECILE_SQL),
    ("incidents_with_zip", geocoding.INCIDENTS_WITH_ZIP_SQL),
    ("descent_by_zip", geocoding.DESCENT_BY_ZIP_SQL),
    ("geocode_join_fanout", geocoding.GEOCODE_JOIN_FANOUT_SQL),
    ("ungeocoded_points", geocoding.UNGEOCODED_POINTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    cols, expected = duckdb_rows(sf001, sql)
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)
