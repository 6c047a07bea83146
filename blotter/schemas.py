"""Declared schemas of the incident extracts, the curated table and lookups.

Extract columns bind by position: whatever names a file carries, column i is
read as the i-th declared field with its declared type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

# Raw extract: 28 fields in published order; the two dates are still text.
RAW_EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("dr_no", _S),
        T.StructField("date_rptd", _S),
        T.StructField("date_occ", _S),
        T.StructField("time_occ", _S),
        T.StructField("area", _S),
        T.StructField("area_name", _S),
        T.StructField("rpt_dist_no", _S),
        T.StructField("part_1_2", _S),
        T.StructField("crm_cd", _S),
        T.StructField("crm_cd_desc", _S),
        T.StructField("mocodes", _S),
        T.StructField("vict_age", T.IntegerType()),
        T.StructField("vict_sex", _S),
        T.StructField("vict_descent", _S),
        T.StructField("premis_cd", _S),
        T.StructField("premis_desc", _S),
        T.StructField("weapon_used_cd", _S),
        T.StructField("weapon_desc", _S),
        T.StructField("status", _S),
        T.StructField("status_desc", _S),
        T.StructField("crm_cd_1", _S),
        T.StructField("crm_cd_2", _S),
        T.StructField("crm_cd_3", _S),
        T.StructField("crm_cd_4", _S),
        T.StructField("location", _S),
        T.StructField("cross_street", _S),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

DATE_COLUMNS = ("date_rptd", "date_occ")

# Curated table: the 26 other columns in source order, then both dates as dates.
CURATED_SCHEMA = T.StructType(
    [f for f in RAW_EXTRACT_SCHEMA.fields if f.name not in DATE_COLUMNS]
    + [T.StructField(name, T.DateType()) for name in DATE_COLUMNS]
)
CURATED_COLUMNS = tuple(CURATED_SCHEMA.fieldNames())

# The four extra crime-code columns hidden by the preview.
EXTRA_CRIME_CODE_COLUMNS = ("crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4")

GEOCODE_SCHEMA = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("zipcode", _S),
    ]
)

INCOME_SCHEMA = T.StructType(
    [
        T.StructField("zip", _S),
        T.StructField("community", _S),
        T.StructField("estimated_median_income", _S),
    ]
)

# Stations: x is longitude, y latitude; prec is the precinct (area) number.
STATION_SCHEMA = T.StructType(
    [
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("fid", T.LongType()),
        T.StructField("division", _S),
        T.StructField("location", _S),
        T.StructField("prec", T.LongType()),
    ]
)

DESCENT_LABEL_SCHEMA = T.StructType(
    [
        T.StructField("vict_descent", _S),
        T.StructField("victim_descent", _S),
    ]
)
