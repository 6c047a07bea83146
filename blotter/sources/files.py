"""CSV and separator-delimited text, read and written with Spark's file sources.

Writers never replace an existing folder: they fail when the target exists.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field separator of the text export.
TEXT_SEPARATOR = "++"


# Quotes inside a value are doubled, spaces around values are kept, and empty
# text is written as an empty field, like NULL.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, **options: str
) -> DataFrame:
    """Headered CSV with a declared schema; columns bind by position, empty
    fields and unreadable values are NULL. Values may hold line breaks, so Spark
    reads each file in one task: publish large tables as many files, or pass
    ``multiLine="false"`` where no value holds a line break."""
    opts = {**CSV_OPTIONS, "multiLine": "true", **options}
    return spark.read.options(**opts).schema(schema).csv(path)


def write_csv(df: DataFrame, path: str, **options: str) -> None:
    """Write headered CSV to a new folder; fails if it exists."""
    opts = {**CSV_OPTIONS, "emptyValue": "", **options}
    df.write.mode("errorifexists").options(**opts).csv(path)


def _field_text(c: Column) -> Column:
    # Dates print as yyyy-MM-dd and doubles as their shortest round-trip text.
    return F.coalesce(c.cast("string"), F.lit(""))


def text_lines(df: DataFrame, sep: str = TEXT_SEPARATOR, name: str = "line") -> DataFrame:
    """One text line per row: every column as text joined by ``sep``; NULL is
    an empty field. Values are not quoted, so a value holding ``sep`` is lossy."""
    fields = [_field_text(df[name]) for name in df.columns]
    return df.select(F.concat_ws(sep, *fields).alias(name))


def write_delimited_text(
    df: DataFrame, path: str, sep: str = TEXT_SEPARATOR
) -> DataFrame:
    """Write rows as headerless ``sep``-delimited lines to a new folder and
    return the lines as a DataFrame."""
    lines = text_lines(df, sep)
    lines.write.mode("errorifexists").text(path)
    return lines


def read_delimited_text(
    spark: SparkSession, path: str, sep: str = TEXT_SEPARATOR, name: str = "fields"
) -> DataFrame:
    """Read text lines and split each on the literal ``sep``, keeping empty
    trailing fields."""
    lines = spark.read.text(path)
    return lines.select(F.split("value", re.escape(sep), -1).alias(name))


def field_at(fields: str | Column, index: int) -> Column:
    """0-based field of a split line; NULL when the line is too short."""
    arr = F.col(fields) if isinstance(fields, str) else fields
    return F.try_element_at(arr, F.lit(index + 1))
