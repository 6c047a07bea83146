"""Column expressions built only from Spark's own functions (no Python UDFs)."""

from blotter.functions.clock import DAY_PARTS, day_part, integer_text
from blotter.functions.codes import (
    area_number,
    is_arrest,
    is_firearm,
    is_located,
    money_amount,
    split_codes,
)
from blotter.functions.dates import REPORT_DATE_PATTERN, days_between, parse_date_text
from blotter.functions.geodesic import geodesic_km, haversine_km

__all__ = [
    "DAY_PARTS",
    "REPORT_DATE_PATTERN",
    "area_number",
    "day_part",
    "days_between",
    "geodesic_km",
    "haversine_km",
    "integer_text",
    "is_arrest",
    "is_firearm",
    "is_located",
    "money_amount",
    "parse_date_text",
    "split_codes",
]
