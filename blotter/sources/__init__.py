"""Readers and writers: extract and lookup tables, CSV and delimited text."""

from blotter.sources.files import (
    read_csv,
    read_delimited_text,
    text_lines,
    write_csv,
    write_delimited_text,
)
from blotter.sources.tables import (
    EXTRACT_TABLES,
    IncidentTables,
    bind_by_position,
    read_table,
)

__all__ = [
    "EXTRACT_TABLES",
    "IncidentTables",
    "bind_by_position",
    "read_csv",
    "read_delimited_text",
    "read_table",
    "text_lines",
    "write_csv",
    "write_delimited_text",
]
