"""Small facts about written tables, added one line at a time.

A table's files are written to a folder of their own first. One line, in a file
of its own, then says that they count, so readers see all of them or none. A
writer that stops before that line leaves only a folder nobody reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.utils import AnalysisException


def add_record(spark: SparkSession, path: str, schema: str, *values: object) -> None:
    """Add one line to the records at ``path``."""
    spark.createDataFrame([values], schema).coalesce(1).write.mode("append").json(path)


def read_records(spark: SparkSession, path: str, schema: str, order: str) -> list[Row]:
    """All lines so far, sorted; none if nothing was ever written."""
    try:
        lines: DataFrame = spark.read.schema(schema).json(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return []
    return lines.orderBy(order).collect()
