"""A stored curated table whose extracts can be replaced by newer publications.

A city publishes an extract again with corrected and withdrawn rows. Replacing
it must drop what was withdrawn, but keep a row that another extract still holds.
The table therefore keeps the rows of each extract, and of equal rows shows one.

The table is kept by report month. A replacement writes the extract's rows to a new
folder, and one record then puts it in force. Other extracts are only compared by
hashes, in the months that the old or the new publication covers; their rows stay
where they are. If the shown one of equal rows leaves, the folder gets another, in the
name of an extract that still holds it. The same folder keeps what left and what
entered, so other tables can follow the changes.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import schemas
from blotter.operators.curation import MONTH_COLUMN, parse_extract
from blotter.sources.records import add_record, read_records

PART_ROWS = 200_000  # rows of a month that one task merges and writes

_RECORD = "version long, folder string, extract string"
_COLUMNS = list(schemas.CURATED_COLUMNS)
_CHANGED = T.StructType([T.StructField("change", T.StringType()), *schemas.CURATED_SCHEMA.fields])
_STORED = T.StructType(
    [
        *schemas.CURATED_SCHEMA.fields,
        T.StructField("extract", T.StringType()),
        T.StructField("shown", T.BooleanType()),
        T.StructField("change", T.StringType()),
        T.StructField(MONTH_COLUMN, T.IntegerType()),
    ]
)


def _month() -> Column:
    """Year and month of the report date as one number; 0 without a date."""
    return F.coalesce(F.year("date_rptd") * 100 + F.month("date_rptd"), F.lit(0))


def _part(parts: dict[int, int]) -> Column:
    """The part of its month that a row belongs to, equal for equal rows."""
    several = [F.lit(x) for month, n in parts.items() if n > 1 for x in (month, n)]
    if not several:
        return F.lit(0)
    return F.coalesce(F.pmod(F.xxhash64(*_COLUMNS), F.create_map(*several)[F.col(MONTH_COLUMN)]).cast("int"), F.lit(0))


def _key(rows: str = "") -> list[Column]:
    """Two 64-bit hashes that together tell rows apart. Hashes pass over NULLs, so where
    those are is hashed too."""
    columns = [F.col(rows + c) for c in _COLUMNS]
    gaps = F.array(*[c.isNull() for c in columns])
    return [F.xxhash64(F.lit(seed), *columns, gaps) for seed in (1, 2)]


@dataclass(frozen=True)
class PublishedTable:
    """The curated rows of all extracts, each in its latest publication.

    ``path`` is a folder of this table alone. Only one writer may replace
    extracts at a time; readers are never disturbed.
    """

    spark: SparkSession
    path: str

    def _versions(self) -> list:
        return read_records(self.spark, f"{self.path}/versions", _RECORD, "version")

    def version(self) -> int:
        """The number of replacements so far."""
        return max((r.version for r in self._versions()), default=0)

    def _rows(self, version: int | None = None) -> DataFrame:
        """The rows of every extract, those not shown too."""
        records = [r for r in self._versions() if version is None or r.version <= version]
        latest = {r.extract: r.version for r in records}
        parts = [
            self._folder(r.folder).where(F.col("extract").isin([name for name, since in latest.items() if since <= r.version]))
            for r in records
        ]
        rows = reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], _STORED)
        return rows.where("change is null or change = 'added'")

    def _folder(self, folder: str) -> DataFrame:
        return self.spark.read.schema(_STORED).parquet(folder)

    def read(self, version: int | None = None) -> DataFrame:
        """The curated rows, as they are now or were at a version."""
        return self._rows(version).where("shown").select(_COLUMNS)

    def replace(self, name: str, extract: DataFrame) -> int:
        """Make ``extract`` (raw rows) the latest publication of the extract ``name``.

        Rows that only the former publication held leave; rows not yet stored
        enter. Doing it again, or again after it stopped anywhere, gives the same
        table. Returns the new version's number.
        """
        new = parse_extract(extract).withColumn(MONTH_COLUMN, _month())
        now = self._rows()
        own = F.col("extract") == name
        covers = new.select(MONTH_COLUMN, F.lit(True).alias("covered")).union(now.select(MONTH_COLUMN, own))
        sizes = covers.groupBy(MONTH_COLUMN).agg(F.max("covered").alias("covered"), F.count("*").alias("n")).where("covered").collect()
        part = _part({r[MONTH_COLUMN]: -(-r.n // PART_ROWS) for r in sizes}).alias("part")

        row, no, none = F.struct(*_COLUMNS).alias("row"), F.lit(False), F.lit(None)
        flags = lambda fresh, former, here, other, there: (
            fresh.alias("fresh"), former.alias("former"), here.alias("here"), other.cast("string").alias("other"), there.alias("there")
        )
        keys = lambda columns: [c.cast("long").alias(name) for c, name in zip(columns, ("key_1", "key_2"))]
        fresh = new.select(MONTH_COLUMN, part, row, *keys([none, none]), *flags(~no, no, no, none, no))
        former = now.where(own).select(MONTH_COLUMN, part, row, *keys([none, none]), *flags(no, ~no, F.col("shown"), none, no))
        others = now.where(~own & F.col(MONTH_COLUMN).isin([r[MONTH_COLUMN] for r in sizes])).select(
            MONTH_COLUMN, part, none.cast(schemas.CURATED_SCHEMA).alias("row"), *keys(_key()), *flags(no, no, no, F.col("extract"), F.col("shown"))
        )
        # Equal rows meet in the task that writes their month, so each row moves once.
        dealt = fresh.unionByName(former).unionByName(others).repartition(MONTH_COLUMN, "part")
        keyed = dealt.withColumns({k: F.coalesce(k, made) for k, made in zip(("key_1", "key_2"), _key("row."))})
        merged = keyed.groupBy(MONTH_COLUMN, "part", "key_1", "key_2").agg(
            F.first("row", ignorenulls=True).alias("row"),
            *[F.max(c).alias(c) for c in ("fresh", "former", "here", "there")],
            F.min("other").alias("other"),
        )
        left, alone = ~F.col("fresh"), F.col("other").isNull()
        kept = merged.where(F.col("fresh") | (F.col("former") & (alone | F.col("here"))))
        rows = kept.select(
            MONTH_COLUMN,
            "row.*",
            F.when(left & ~alone, F.col("other")).otherwise(name).alias("extract"),
            F.when(left, ~alone).otherwise(~F.col("there")).alias("shown"),
            F.when(alone & left, "removed").when(alone & ~F.col("former"), "added").alias("change"),
        )

        version, folder = self.version() + 1, f"{self.path}/rows-{uuid.uuid4().hex}"
        rows.write.option("compression", "zstd").partitionBy(MONTH_COLUMN).parquet(folder)
        add_record(self.spark, f"{self.path}/versions", _RECORD, version, folder, name)
        return version

    def changes(self, after: int, upto: int) -> DataFrame:
        """Rows that left (``change`` is ``removed``) or entered (``added``) since
        version ``after``, up to version ``upto``. A row may do both in turn."""
        parts = [
            self._folder(r.folder).where("change is not null").select(_CHANGED.fieldNames())
            for r in self._versions()
            if after < r.version <= upto
        ]
        return reduce(DataFrame.unionByName, parts, self.spark.createDataFrame([], _CHANGED))
