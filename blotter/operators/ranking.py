"""Numbering rows within groups and keeping the first few."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Number rows 1, 2, 3, ... within each group by ``order`` and keep the
    first ``n``; ``order`` must break ties for a repeatable result.

    The ``<= n`` filter lets Spark apply a per-group limit on each task before
    the shuffle, so no group sends more than ``n`` rows per task even when one
    group holds most of the data.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
