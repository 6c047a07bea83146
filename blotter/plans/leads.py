"""Leads for open cases: the solved case of the same crime done most alike."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.codes import has_status, is_arrest, split_codes
from blotter.plans.sqltext import over_curated
from blotter.session import stored

TIE = 1e-9  # likenesses this close are equal
# Sets of codes compared with as many others in one group, and meetings looked at together.
BLOCK_SETS = 250_000
MEETINGS = 4_000_000


def _cases(curated: DataFrame) -> DataFrame:
    """Each report number and crime with its distinct codes; those without codes are left out."""
    rows = curated.where("dr_no is not null and crm_cd is not null").select(
        "dr_no", "crm_cd", is_arrest().alias("solved"), has_status("IC").alias("open"), split_codes("mocodes").alias("codes")
    )
    cases = rows.groupBy("dr_no", "crm_cd").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("codes")))).alias("codes"), F.max("solved").alias("solved"), F.min("open").alias("open")
    )
    return cases.where(F.size("codes") > 0)


def _sets(cases: DataFrame) -> DataFrame:
    """Each crime's distinct sets of codes, with the first solved case and whether an open one has them."""
    sets = cases.groupBy("crm_cd", "codes").agg(F.min(F.when(F.col("solved"), F.col("dr_no"))).alias("solved_no"), F.max("open").alias("open"))
    return stored(sets.where("open or solved_no is not null").withColumn("set", F.monotonically_increasing_id()), "code-sets")


def _weighed(cases: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets with the weight of each of their codes."""
    total = cases.count()
    codes = cases.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count("*").alias("n"))
    weights = codes.select("code", F.log(1 + total / F.col("n")).alias("weight"))
    parts = sets.select("set", "crm_cd", "solved_no", F.explode("codes").alias("code")).join(F.broadcast(weights), "code")
    parts = parts.groupBy("set", "crm_cd", "solved_no").agg(F.collect_list(F.struct("code", "weight")).alias("parts"))
    return stored(parts.select("set", "crm_cd", "solved_no", F.col("parts.code").alias("codes"), F.col("parts.weight").alias("weights")), "weighed-sets")


class _Sets:
    """Sets of codes as arrays: the codes of all sets in a row, each set's in ascending order."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, sizes: np.ndarray):
        owner = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((ids, owner))
        self.owner, self.ids, self.weights = owner, ids[order].astype(np.int64), weights[order]
        self.ends = np.cumsum(sizes)
        self.total = np.bincount(owner, self.weights, len(sizes))

    def pairs(self, first: int, last: int, codes: int) -> tuple[np.ndarray, ...]:
        """Owner, key and weight of every two codes of the sets ``first`` to ``last`` - 1."""
        at = np.arange(self.ends[first - 1] if first else 0, self.ends[last - 1])
        a, b = _spread(at + 1, self.ends[self.owner[at]] - at - 1)
        a = at[a]
        return self.owner[a], self.ids[a] * codes + self.ids[b], self.weights[a] + self.weights[b]


def _spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of positions: the number of the run, and the position, of each."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _portions(owner: np.ndarray, counts: np.ndarray) -> list[slice]:
    """Slices that keep each owner whole, with about ``MEETINGS`` of the counts."""
    if not len(owner):
        return []
    starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    share = (np.cumsum(counts) - counts)[starts] // MEETINGS
    cuts = [*starts[np.r_[True, share[1:] != share[:-1]]], len(owner)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def _closest(mine: np.ndarray, likeness: np.ndarray, other: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Of each open set's matches, those as alike as the best; the first of equal ones."""
    order = np.lexsort((other, -likeness, mine))
    mine, likeness, other, shared = (x[order] for x in (mine, likeness, other, shared))
    new = np.r_[True, mine[1:] != mine[:-1]][: len(mine)]
    best = likeness[new][np.cumsum(new) - 1]
    keep = (likeness >= best - TIE) & (new | np.r_[True, likeness[1:] != likeness[:-1]][: len(mine)])
    return np.rec.fromarrays([x[keep] for x in (mine, likeness, other, shared)], names="mine,likeness,other,shared")


def _match_sets(opened: pa.Table, solved: pa.Table) -> pa.Table:
    """The solved sets most like each open one.

    Sets that share two codes or more meet at every two of them. Of those that share a
    single code, only the ones with the least weight besides can be the best.
    """
    if not opened.num_rows or not solved.num_rows:
        return pa.table({"set": pa.array([], pa.int64()), "match_dr_no": pa.array([], pa.string()), "likeness": pa.array([], pa.float64()), "shared_codes": pa.array([], pa.int32())})
    solved = solved.sort_by("solved_no")
    flat = [pc.list_flatten(t["codes"].combine_chunks()) for t in (opened, solved)]
    coded = pa.concat_arrays(flat).dictionary_encode()
    ids, codes = coded.indices.to_numpy(), len(coded.dictionary)
    a, b = (
        _Sets(i, pc.list_flatten(t["weights"].combine_chunks()).to_numpy(), pc.list_value_length(t["codes"].combine_chunks()).to_numpy())
        for t, i in ((opened, ids[: len(flat[0])]), (solved, ids[len(flat[0]) :]))
    )
    found = []

    lightest = np.full(codes, np.inf)
    np.minimum.at(lightest, b.ids, b.total[b.owner])
    # Likenesses differ by more than TIE where the totals differ by more than this.
    slack = 4 * TIE * (a.total.max() + b.total.max()) ** 2
    light = np.flatnonzero(b.total[b.owner] <= lightest[b.ids] + slack)
    light = light[np.lexsort((b.owner[light], b.total[b.owner[light]], b.ids[light]))]
    code, total = b.ids[light], b.total[b.owner[light]]
    light = light[np.r_[True, (code[1:] != code[:-1]) | (total[1:] != total[:-1])]]
    start, end = (np.searchsorted(b.ids[light], a.ids, side) for side in ("left", "right"))
    for part in _portions(a.owner, end - start):
        at, other = _spread(start[part], (end - start)[part])
        mine, weight, other = a.owner[part][at], a.weights[part][at], b.owner[light[other]]
        found.append(_closest(mine, weight / (a.total[mine] + b.total[other] - weight), other, np.ones(len(mine), np.int64)))

    owner, keys, _ = b.pairs(0, len(b.ends), codes)
    order = np.argsort(keys, kind="stable")
    owner, keys = owner[order], keys[order]
    for first in range(0, len(a.ends), 20_000):
        mine, key, weight = a.pairs(first, min(first + 20_000, len(a.ends)), codes)
        start, end = (np.searchsorted(keys, key, side) for side in ("left", "right"))
        for part in _portions(mine, end - start):
            at, other = _spread(start[part], (end - start)[part])
            if not len(at):
                continue
            meeting = mine[part][at] * len(b.ends) + owner[other]
            order = np.argsort(meeting, kind="stable")
            new = np.flatnonzero(np.r_[True, np.diff(meeting[order]) != 0])
            # k shared codes meet in k * (k - 1) / 2 pairs, each code in k - 1 of them.
            shared = np.rint((1 + np.sqrt(1 + 8 * np.diff(np.r_[new, len(order)]))) / 2).astype(np.int64)
            common = np.add.reduceat(weight[part][at][order], new) / (shared - 1)
            me, other = np.divmod(meeting[order][new], len(b.ends))
            found.append(_closest(me, common / (a.total[me] + b.total[other] - common), other, shared))

    best = np.concatenate(found)
    best = _closest(*(best[c] for c in ("mine", "likeness", "other", "shared")))
    numbers = solved["solved_no"].take(pa.array(best["other"]))
    return pa.table({"set": opened["set"].take(pa.array(best["mine"])), "match_dr_no": numbers, "likeness": best["likeness"], "shared_codes": best["shared"].astype(np.int32)})


def _in_blocks(opened: DataFrame, solved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables dealt into blocks by crime; each block of the one meets each of the other."""
    blocks = lambda sets, name: sets.groupBy("crm_cd").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias(name))
    sizes = F.broadcast(blocks(opened, "mine").join(blocks(solved, "theirs"), "crm_cd"))
    deal = lambda sets, own, other: sets.join(sizes, "crm_cd").withColumns(
        {own: F.pmod(F.xxhash64("set"), own).cast("int"), other: F.explode(F.sequence(F.lit(0), F.col(other) - 1))}
    )
    return deal(opened, "mine", "theirs"), deal(solved, "theirs", "mine")


def match_open_to_solved_cases(curated: DataFrame) -> DataFrame:
    """For each open case, the solved case of the same crime whose methods are most alike.

    A case is a report number and crime code. Rare codes weigh more: with n of N cases, a
    code weighs ln(1 + N / n). The ``likeness`` of two cases is the weight of the codes
    they share as a share of the weight of all codes of either. Equal ones go to the lower
    report number. Open cases that share no code with a solved one have no row; a case is
    open if all its rows say that the investigation continues, solved if any has an arrest.

    Cases with the same codes are compared once. An open case with just the codes of a
    solved one has its match; all others are compared in blocks of one crime's cases.
    """
    cases = stored(_cases(curated), "cases")
    sets = _sets(cases)
    weighed = _weighed(cases, sets)
    opened, solved = _in_blocks(weighed.where("solved_no is null"), weighed.where("solved_no is not null"))
    block = ["crm_cd", "mine", "theirs"]
    close = opened.groupBy(*block).cogroup(solved.toDF(*solved.columns).groupBy(*block)).applyInArrow(
        _match_sets, "set long, match_dr_no string, likeness double, shared_codes int"
    )
    each = close.groupBy("set").agg(F.max("likeness").alias("highest"), F.collect_list(F.struct("match_dr_no", "likeness", "shared_codes")).alias("all"))
    best = each.select("set", F.array_min(F.filter("all", lambda m: m["likeness"] >= F.col("highest") - TIE)).alias("match"))
    same = sets.where("open and solved_no is not null").select(
        "crm_cd", "codes", F.struct(F.col("solved_no").alias("match_dr_no"), F.lit(1.0).alias("likeness"), F.size("codes").alias("shared_codes")).alias("match")
    )
    found = stored(sets.join(best, "set").select("crm_cd", "codes", "match").unionByName(same), "case-matches")
    return cases.where("open").join(found, ["crm_cd", "codes"]).select("dr_no", "crm_cd", "match.*")


# Every pair of cases that share a code, compared in full.
MATCH_OPEN_TO_SOLVED_CASES_SQL = over_curated(r""", numbered AS (
    SELECT dr_no, crm_cd, mocodes, coalesce(upper(regexp_replace(status, '^\s+|\s+$', '', 'g')), '') AS status
    FROM curated WHERE dr_no IS NOT NULL AND crm_cd IS NOT NULL
), coded AS (
    SELECT DISTINCT * FROM (SELECT dr_no, crm_cd, unnest(regexp_split_to_array(mocodes, '\s+')) AS code FROM numbered) WHERE code <> ''
), state AS (
    SELECT dr_no, crm_cd, bool_or(status IN ('AA', 'JA')) AS solved, bool_and(status = 'IC') AS open FROM numbered GROUP BY ALL
), weights AS (
    SELECT code, ln(1 + (SELECT count(*) FROM (SELECT DISTINCT dr_no, crm_cd FROM coded)) / count(*)) AS w FROM coded GROUP BY code
), weighed AS (
    SELECT *, sum(w) OVER (PARTITION BY dr_no, crm_cd) AS total FROM coded JOIN weights USING (code) JOIN state USING (dr_no, crm_cd)
), pairs AS (
    SELECT a.dr_no, a.crm_cd, b.dr_no AS match_dr_no, count(*)::INTEGER AS shared_codes,
           sum(a.w) / (any_value(a.total) + any_value(b.total) - sum(a.w)) AS likeness
    FROM weighed a JOIN weighed b ON a.crm_cd = b.crm_cd AND a.code = b.code AND a.open AND b.solved GROUP BY ALL
), best AS (SELECT *, max(likeness) OVER (PARTITION BY dr_no, crm_cd) AS highest FROM pairs)
SELECT dr_no, crm_cd, match_dr_no, likeness, shared_codes FROM best WHERE likeness >= highest - 1e-9
QUALIFY row_number() OVER (PARTITION BY dr_no, crm_cd ORDER BY match_dr_no) = 1""")
