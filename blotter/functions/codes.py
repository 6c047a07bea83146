"""Predicates and parsers for incident codes, areas, coordinates and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions._cols import ColumnOrName, col
from blotter.functions.clock import integer_text

# Status codes of an arrest: adult arrest and juvenile arrest.
ARREST_STATUSES = ("AA", "JA")


def area_number(c: ColumnOrName = "area") -> Column:
    """Integer value of an area text ('01' and '1' are both 1), else NULL."""
    return integer_text(c, "int")


def is_firearm(c: ColumnOrName = "weapon_used_cd") -> Column:
    """Weapon codes starting with the character '1' are firearms; NULL is not."""
    return F.coalesce(col(c).startswith("1"), F.lit(False))


def has_status(*codes: str, c: ColumnOrName = "status") -> Column:
    """Status is one of ``codes``, ignoring case and surrounding white space."""
    trimmed = F.upper(F.regexp_replace(col(c), r"^\s+|\s+$", ""))
    return F.coalesce(trimmed.isin(*codes), F.lit(False))


def is_arrest(c: ColumnOrName = "status") -> Column:
    """Status is an arrest."""
    return has_status(*ARREST_STATUSES, c=c)


def is_located(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Both coordinates present and non-zero (0.0 marks a withheld location)."""
    lat, lon = col(lat), col(lon)
    return F.coalesce((lat != 0) & (lon != 0), F.lit(False))


def money_amount(c: ColumnOrName, data_type: str = "decimal(18,2)") -> Column:
    """Money text such as '$52,806' as a number. Without '$' and ',' it must be
    digits with at most two decimals; anything else ('---', '-5') gives NULL."""
    plain = F.regexp_replace(col(c), r"[$,]", "")
    return F.when(plain.rlike(r"^[0-9]+(\.[0-9]{1,2})?\z"), plain.try_cast(data_type))


def split_codes(c: ColumnOrName = "mocodes") -> Column:
    """Codes of a white-space separated list; empty pieces dropped, NULL gives []."""
    parts = F.split(F.coalesce(col(c), F.lit("")), r"\s+")
    return F.filter(parts, lambda p: p != F.lit(""))
