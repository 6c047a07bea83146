"""Reports without a number, matched to the incidents on file they may repeat.

This is probabilistic record linkage after Fellegi and Sunter. Pairs are compared
detail by detail. How often a detail agrees by chance follows from how often its
values occur; how often it agrees for the same incident is learnt by expectation
maximisation over the candidate pairs, without any known matches. A report is given
the number of an incident only if that is more likely than all its other candidates
and than none of them together.

Candidate pairs agree in place and, within a day, in time; or in all details but one
of these two.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.codes import area_number, is_located
from blotter.session import stored

# What is compared besides the date: what a column must be like to agree.
DETAILS = ("area", "crm_cd", "premis_cd", "vict_age", "vict_sex", "vict_descent")
COMPARED = ("day", "place", *DETAILS)
# Outcomes of a comparison.
UNKNOWN, SAME, NEXT_DAY, DIFFERENT = range(4)
LEAST_LIKELY = 0.9


def _details(rows: DataFrame, number: Column) -> DataFrame:
    """One struct per row with what is compared, and its ``number``. The place is the
    address, which also stands for the point of its block."""
    address = F.regexp_replace(F.lower(F.trim("location")), r"\s+", " ")
    # Not nullif: its common expression keeps Spark from dropping an earlier distinct of whole rows.
    address = F.when(address != "", address)
    point = F.when(is_located(), F.concat_ws(",", "lat", "lon"))
    parts = {"day": F.unix_date("date_occ"), "place": F.coalesce(address, point), "area": area_number("area")}
    return rows.select(number.alias("number"), F.struct(*((parts[c] if c in parts else F.col(c)).alias(c) for c in COMPARED)).alias("own"))


def _keys(own: Column, days: tuple[int, ...]) -> Column:
    """Hashes of what a pair must share; none where a part of it is missing."""
    whole = lambda *parts: F.when(~F.exists(F.array(*(p.isNull() for p in parts)), lambda x: x), F.xxhash64(*parts))
    details = [own[c] for c in DETAILS]
    keys = [whole(F.lit("when"), own["place"], own["day"] + i) for i in days]
    keys += [whole(F.lit("but place"), own["day"], *details), whole(F.lit("but day"), own["place"], *details)]
    return F.explode(F.array_compact(F.array(*keys))).alias("key")


def _outcome(c: str) -> Column:
    a, b = F.col(f"a.{c}"), F.col(f"b.{c}")
    other = F.when(F.abs(a - b) == 1, NEXT_DAY).otherwise(DIFFERENT) if c == "day" else F.lit(DIFFERENT)
    return F.when(a.isNull() | b.isNull(), UNKNOWN).when(a == b, SAME).otherwise(other).alias(c)


def chance_agreement(reports: DataFrame, on_file: DataFrame) -> np.ndarray:
    """For each compared detail, how often each outcome comes up between a report and
    an unrelated incident, from the counts of every value."""

    def values(rows: DataFrame, column: str, days: dict[str, int]) -> DataFrame:
        named = [(c, F.col(f"own.{c}")) for c in COMPARED] + [(name, F.col("own.day") + i) for name, i in days.items()]
        each = F.explode(F.array(*(F.struct(F.lit(n).alias("name"), v.cast("string").alias("value")) for n, v in named)))
        return rows.select(each.alias("v")).where("v.value is not null").groupBy("v.name", "v.value").agg(F.count("*").alias(column))

    both = values(reports, "n", {"before": 0, "after": 0}).join(values(on_file, "m", {"before": 1, "after": -1}), ["name", "value"], "full")
    n, m = (F.coalesce(c, F.lit(0)).cast("double") for c in ("n", "m"))
    shares = {r.name: r.share for r in both.groupBy("name").agg((F.sum(n * m) / (F.sum(n) * F.sum(m))).alias("share")).collect()}
    out = np.ones((len(COMPARED), 4))
    for i, c in enumerate(COMPARED):
        same, near = shares.get(c) or 0.0, sum(shares.get(x) or 0.0 for x in ("before", "after")) if c == "day" else 0.0
        out[i, 1:] = np.clip([same, near, 1 - same - near], 1e-12, 1)
    return out


def learn_agreement(outcomes: np.ndarray, counts: np.ndarray, chance: np.ndarray, pairs: float, rounds: int = 100) -> tuple[np.ndarray, float]:
    """How often each outcome comes up for the same incident, and the share of all
    ``pairs`` that are one; from the ``counts`` of each combination of ``outcomes``."""
    fields = np.arange(outcomes.shape[1])
    same = np.tile([1.0, 0.9, 0.05, 0.05], (len(fields), 1))
    share = 1 / np.sqrt(pairs)
    for _ in range(rounds):
        odds = share / (1 - share) * (same[fields, outcomes] / chance[fields, outcomes]).prod(1)
        matches = counts * odds / (1 + odds)
        share = np.clip(matches.sum() / pairs, 1e-15, 0.5)
        for i in fields:
            seen = np.bincount(outcomes[:, i], matches, 4)[1:] + [0.5, 0.01, 0.01]
            same[i, 1:] = seen / seen.sum()
    return same, share


def link_reports(reports: DataFrame, on_file: DataFrame, number: str = "dr_no") -> DataFrame:
    """Give every report the ``number`` of the incident on file that it repeats.

    Both tables have the curated columns date_occ, area, location, crm_cd, premis_cd,
    vict_age, vict_sex, vict_descent, lat and lon; any of them may be NULL. Returns
    the rows of ``reports``, all columns, with ``matched``: NULL where no incident is
    likely enough. Several reports may match one incident.
    """
    numbered = stored(reports.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id")), "unnumbered-reports")
    new = _details(numbered.select("row.*", "id"), F.col("id"))
    known = stored(_details(on_file.where(F.col(number).isNotNull()), F.col(number)).distinct(), "incidents-on-file")
    pairs = float(new.count()) * known.count()

    left = new.select(F.col("number").alias("id"), F.col("own").alias("a"), _keys(F.col("own"), (0,)))
    right = known.select("number", F.col("own").alias("b"), _keys(F.col("own"), (-1, 0, 1)))
    compared = stored(left.join(right, "key").select("id", "number", *map(_outcome, COMPARED)).distinct(), "compared-reports")
    combinations = compared.groupBy(*COMPARED).agg(F.count("*").alias("n")).toPandas()  # 4 outcomes of few details
    if combinations.empty:
        return numbered.select("row.*", F.lit(None).cast("string").alias("matched"))

    chance = chance_agreement(new, known)
    same, share = learn_agreement(combinations[list(COMPARED)].to_numpy(int), combinations["n"].to_numpy(float), chance, pairs)
    weights = np.log(same / chance)
    weight = sum((F.get(F.lit([float(w) for w in weights[i]]), F.col(c)) for i, c in enumerate(COMPARED)), F.lit(float(np.log(share / (1 - share)))))
    odds = compared.groupBy("id", "number").agg(F.exp(F.max(F.least(weight, F.lit(500.0)))).alias("odds"))
    best = odds.groupBy("id").agg(F.min(F.struct(-F.col("odds"), "number")).alias("best"), F.max("odds").alias("most"), F.sum("odds").alias("all"))
    likely = best.where(F.col("most") >= LEAST_LIKELY * (1 + F.col("all"))).select("id", F.col("best.number").alias("matched"))
    return numbered.join(likely, "id", "left").select("row.*", "matched")
