"""Codes that recur together in incidents, and how far beyond chance."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.codes import split_codes
from blotter.session import stored

# A combination recurs when so many incidents have it, and one in so many of all.
LEAST_INCIDENTS, LEAST_SHARE = 10, 1000
BLOCK_ROWS = 100_000  # rows that one task searches at once


def incident_codes(curated: DataFrame) -> DataFrame:
    """Each row's distinct codes of crime, premise, weapon and modus operandi, told
    apart by their kind."""
    named = {"crime:": "crm_cd", "premise:": "premis_cd", "weapon:": "weapon_used_cd"}
    single = [F.when(F.col(c) != "", F.concat(F.lit(kind), c)) for kind, c in named.items()]
    several = F.transform(split_codes("mocodes"), lambda code: F.concat(F.lit("mo:"), code))
    return curated.select(F.array_sort(F.array_distinct(F.concat(F.array_compact(F.array(*single)), several))).alias("codes"))


def _codes(block: pa.Table) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The codes of a block; then, row by row, which of them the row has, and the row."""
    lists = block["codes"].combine_chunks()
    coded = lists.flatten().dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64), pc.list_parent_indices(lists).to_numpy()


def _search(block: pa.Table, least: int) -> Iterator[tuple[tuple[str, ...], int]]:
    """Every set of codes that at least ``least`` rows of the block have, with their number.

    A set can only recur if it still does without its last code, so each step extends the
    occurrences of the sets that recur by one later code of the same row, and counts again.
    """
    names, codes, rows = _codes(block)
    often = np.bincount(codes, minlength=len(names))[codes] >= least
    codes, rows = codes[often], rows[often]
    ends = np.searchsorted(rows, rows, side="right")
    shorter, sets, at = [()], codes, np.arange(len(codes))
    while len(at):
        kinds, which, n = np.unique(sets, return_inverse=True, return_counts=True)
        often = n >= least
        shorter = [(*shorter[kind // len(names)], names[kind % len(names)]) for kind in kinds[often].tolist()]
        yield from zip(shorter, n[often].tolist())
        held, at = (np.cumsum(often) - 1)[which[often[which]]], at[often[which]]
        later = ends[at] - at - 1
        step = np.arange(later.sum()) - np.repeat(np.cumsum(later) - later, later)
        at = np.repeat(at + 1, later) + step
        sets = np.repeat(held, later) * len(names) + codes[at]


def _count(block: pa.Table, sets: list[list[str]]) -> Iterator[tuple[list[str], int]]:
    """The number of the block's rows that have each of the given sets."""
    names, codes, rows = _codes(block)
    ends = np.cumsum(np.bincount(codes, minlength=len(names)))
    holders = dict(zip(names, np.split(rows[np.argsort(codes, kind="stable")], ends[:-1])))
    for codes in sets:
        if all(code in holders for code in codes):
            few_first = sorted((holders[code] for code in codes), key=len)
            yield codes, len(reduce(lambda a, b: a[np.isin(a, b, assume_unique=True)], few_first))


def _table(key: tuple, sets: Iterable[tuple[Iterable[str], int]]) -> pa.Table:
    rows = [{"codes": list(codes), "block": key[0].as_py(), "n": n} for codes, n in sets]
    return pa.Table.from_pylist(rows, pa.schema({"codes": pa.list_(pa.string()), "block": pa.int32(), "n": pa.int64()}))


def recurring_sets(rows: DataFrame, total: int, least: int) -> DataFrame:
    """Every set of codes that at least ``least`` of the ``total`` rows have together:
    its ``codes`` in ascending order and their number of rows ``n``.

    ``rows`` has the ``codes`` of each row, each once, and a number ``deal`` that deals
    the rows evenly into blocks. A set that recurs among all rows has at least its share
    of them in some block. So each block finds its own recurring sets, and then counts
    those that only other blocks found.
    """
    blocks = max(1, -(-total // BLOCK_ROWS))
    dealt = rows.select("codes", F.pmod("deal", F.lit(blocks)).cast("int").alias("block"))

    def search(key: tuple, block: pa.Table) -> pa.Table:
        return _table(key, _search(block, -(-least * block.num_rows // total)))

    def count(key: tuple, wanted: pa.Table, block: pa.Table) -> pa.Table:
        return _table(key, _count(block, wanted["codes"].to_pylist()) if wanted.num_rows and block.num_rows else [])

    kind = "codes array<string>, block int, n long"
    found = stored(dealt.groupBy("block").applyInArrow(search, kind), "block-sets")
    others = F.array_except(F.sequence(F.lit(0), F.lit(blocks - 1)), F.collect_list("block"))
    missed = found.groupBy("codes").agg(others.alias("blocks")).select("codes", F.explode("blocks").alias("block"))
    counted = missed.groupBy("block").cogroup(dealt.groupBy("block")).applyInArrow(count, kind)
    return found.unionByName(counted).groupBy("codes").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def recurring_code_combinations(curated: DataFrame) -> DataFrame:
    """Every set of two or more codes that recurs: the ``codes`` in order, their number
    ``size``, the ``incidents`` that have them all, and ``lift``, how many times more
    often they occur together than if they had nothing to do with each other."""
    rows = stored(incident_codes(curated).withColumn("deal", F.monotonically_increasing_id()), "incident-codes")
    total = rows.count()
    sets = stored(recurring_sets(rows, total, max(LEAST_INCIDENTS, -(-total // LEAST_SHARE))), "recurring-sets")
    singles = sets.where(F.size("codes") == 1).select(F.col("codes")[0].alias("code"), (F.col("n") / total).alias("share"))
    parts = sets.where(F.size("codes") > 1).select("codes", "n", F.explode("codes").alias("code")).join(singles, "code")
    found = parts.groupBy("codes", "n").agg(F.product("share").alias("expected"))
    lift = F.col("n") / total / F.col("expected")
    return found.select(F.array_join("codes", " ").alias("codes"), F.size("codes").alias("size"), F.col("n").alias("incidents"), lift.alias("lift"))
