"""Clock times written as ``HHmm`` integers and the parts of the day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions._cols import ColumnOrName, col

# Parts of the day by HHmm value, bounds inclusive, first match wins. Minutes
# are not checked, so 975 is morning; 2400, 1175 and 460-499 match nothing.
DAY_PARTS: tuple[tuple[str, int, int], ...] = (
    ("morning", 500, 1159),
    ("afternoon", 1200, 1659),
    ("night", 1700, 2059),
    ("midnight", 2100, 2359),
    ("midnight", 0, 459),
)

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def integer_text(c: ColumnOrName, data_type: str = "bigint") -> Column:
    """Value of an optionally signed integer text ('0930' and '930' give 930);
    NULL for anything else, for NULL, or when it does not fit ``data_type``."""
    c = col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast(data_type))


def day_part(
    c: ColumnOrName,
    parts: Sequence[tuple[str, int, int]] = DAY_PARTS,
    other: str = "NA",
) -> Column:
    """Label a clock-time text by the first part whose range holds its integer
    value; ``other`` when none does or the text is no integer."""
    t = integer_text(c)
    expr = None
    for label, low, high in parts:
        cond = t.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))
