"""The incident dataset: two raw extracts and four lookup tables in one folder.

Each table is stored as ``<folder>/<name>.<format>`` (Parquet by default, or
CSV with a header). Columns bind by position to the declared schemas, so a
file whose header spells names differently still reads correctly. The curated
incidents come from both extracts, or from a curated table stored earlier.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import schemas
from blotter.sources.files import read_csv

# Table names of the dataset.
EXTRACT_TABLES = ("crime_2010_2019", "crime_2020_on")
GEOCODE_TABLE = "reverse_geocodes"
INCOME_TABLE = "zip_incomes"
STATION_TABLE = "police_stations"
DESCENT_LABEL_TABLE = "descent_labels"


def bind_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give column i the name and type of the i-th declared field.

    Values that do not fit the declared type become NULL, and declared fields
    beyond the file's last column are NULL, as a CSV reader does.
    """
    fields = df.schema.fields
    out = []
    for i, want in enumerate(schema.fields):
        if i < len(fields):
            c = df[fields[i].name]
            if fields[i].dataType != want.dataType:
                c = c.try_cast(want.dataType)
        else:
            c = F.lit(None).cast(want.dataType)
        out.append(c.alias(want.name))
    return df.select(out)


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a table with a declared schema, binding columns by position."""
    if fmt == "csv":
        return read_csv(spark, path, schema, **options)
    return bind_by_position(spark.read.format(fmt).options(**options).load(path), schema)


@dataclass(frozen=True)
class IncidentTables:
    """Lazy access to the tables of one dataset folder.

    ``stored`` is the path of a curated table written earlier; where it is
    given, the extracts are not curated again.
    """

    spark: SparkSession
    folder: str
    fmt: str = "parquet"
    stored: str | None = None

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.{self.fmt}"

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        return read_table(self.spark, self.path(name), schema, self.fmt)

    def extract(self, name: str) -> DataFrame:
        """One raw extract, 28 declared columns, dates still text."""
        return self.read(name, schemas.RAW_EXTRACT_SCHEMA)

    def extracts(self) -> list[DataFrame]:
        return [self.extract(name) for name in EXTRACT_TABLES]

    def curated(self) -> DataFrame:
        """The curated incident table (lazy)."""
        from blotter.operators.curation import curate, read_stored

        if self.stored is not None:
            return read_stored(self.spark, self.stored)
        return curate(*self.extracts())

    def geocodes(self) -> DataFrame:
        return self.read(GEOCODE_TABLE, schemas.GEOCODE_SCHEMA)

    def incomes(self) -> DataFrame:
        return self.read(INCOME_TABLE, schemas.INCOME_SCHEMA)

    def stations(self) -> DataFrame:
        return self.read(STATION_TABLE, schemas.STATION_SCHEMA)

    def descent_labels(self) -> DataFrame:
        return self.read(DESCENT_LABEL_TABLE, schemas.DESCENT_LABEL_SCHEMA)


def open_tables(spark: SparkSession, source: str | IncidentTables) -> IncidentTables:
    """The tables of a dataset folder; tables already opened pass through."""
    return source if isinstance(source, IncidentTables) else IncidentTables(spark, source)
