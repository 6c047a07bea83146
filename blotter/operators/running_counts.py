"""Counts of a published table's rows, kept current from its changes.

A replaced extract subtracts the rows that it withdrew and adds the new ones;
the incidents themselves are not read again. Each stored count knows the version
of the table that it covers, so no change counts twice or is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.publications import PublishedTable
from blotter.session import new_table_path
from blotter.sources.records import add_record, read_records

_RECORD = "version long, folder string"


@dataclass(frozen=True)
class RunningCounts:
    """The number of rows of ``table`` per group, recorded under ``path``.

    ``keys`` are named columns of the table's rows; rows count where ``where`` is true.
    """

    table: PublishedTable
    path: str
    keys: tuple[Column, ...]
    where: Column

    def _records(self) -> list:
        return read_records(self.table.spark, self.path, _RECORD, "version")

    def refresh(self) -> DataFrame:
        """Count the table's changes since the last refresh; returns the current counts.

        A stop before the end leaves the former counts in force, and the next
        refresh starts from them.
        """
        done, latest = self._records(), self.table.version()
        covered = done[-1].version if done else 0
        if latest > covered or not done:
            sign = F.when(F.col("change") == "added", 1).otherwise(-1)
            counts = self.table.changes(covered, latest).where(self.where).groupBy(*self.keys).agg(F.sum(sign).alias("n"))
            groups = counts.columns[:-1]
            if done:
                counts = counts.unionByName(self.read())
            folder = new_table_path(self.table.spark, "counts")
            counts.groupBy(*groups).agg(F.sum("n").alias("n")).where("n <> 0").write.parquet(folder)
            add_record(self.table.spark, self.path, _RECORD, latest, folder)
        return self.read()

    def read(self) -> DataFrame:
        """Each group that has rows, with their number ``n``, at the last refresh."""
        return self.table.spark.read.parquet(self._records()[-1].folder)
