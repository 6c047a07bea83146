"""Date parsing and date arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions._cols import ColumnOrName, col

# Published date text: two-digit month and day, four-digit year, 12-hour clock.
REPORT_DATE_PATTERN = "MM/dd/yyyy hh:mm:ss a"


def parse_date_text(c: ColumnOrName, pattern: str = REPORT_DATE_PATTERN) -> Column:
    """Calendar date of a timestamp text; NULL when the text does not fit the
    pattern or names no real day (``02/30``, ``1/8/2020``, ``UNKNOWN``, empty)."""
    return F.to_date(F.try_to_timestamp(col(c), F.lit(pattern)))


def days_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Whole days from ``earlier`` to ``later``; negative when ``later`` is earlier."""
    return F.datediff(col(later), col(earlier))
