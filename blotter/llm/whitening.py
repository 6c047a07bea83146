"""Whitening of embeddings over their distinct vectors.

Vectors are rounded down to steps, so that copies and nearly equal ones
coincide, and identical ones are grouped. The covariance is a matrix product
over the centred distinct vectors, each weighted by its number of copies (or by
one). Every distinct vector is then whitened once, and the result is joined back
to the rows. Only sums and the square covariance matrix reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.lookups import join_groups
from blotter.session import stored

STEPS = 64
LEAST_SHARE = 1e-12  # of the largest eigenvalue; components below it are noise


def _matrix(batch: pa.RecordBatch, column: str, size: int) -> np.ndarray:
    return batch[column].flatten().to_numpy().reshape(-1, size)


def _sums(rows: DataFrame, column: str, size: int, kind: str) -> np.ndarray:
    """The weighted sum of each dimension, exact for whole numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64 if kind == "long" else float)
        for batch in batches:
            total += batch["weight"].to_numpy() @ _matrix(batch, column, size)
        yield pa.RecordBatch.from_pydict({"at": pa.array(np.arange(size), pa.int32()), "total": total})

    parts = rows.select("weight", column).mapInArrow(add, f"at int, total {kind}")
    return np.array([r.total for r in parts.groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()])


def covariance(rows: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """The covariance of ``column``, where row i counts ``weight`` times; divisor ``n``."""
    size = len(mean)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch, column, size) - mean
            total += (centred * batch["weight"].to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_pydict({"at": pa.array(np.arange(size), pa.int32()), "line": pa.array(list(total), pa.list_(pa.float64()))})

    def add(parts: pa.Table) -> pa.Table:
        lines = parts["line"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        return pa.table({"at": parts["at"][:1], "line": pa.array([lines.sum(0)], pa.list_(pa.float64()))})

    shape = "at int, line array<double>"
    lines = rows.select("weight", column).mapInArrow(multiply, shape).groupBy("at").applyInArrow(add, shape)
    return np.array([r.line for r in lines.orderBy("at").collect()]) / n


def deviations(vectors: np.ndarray, sums: np.ndarray, n: int) -> list[int]:
    """For each vector x, the exact sum over its dimensions of ``(n * x - sums) ** 2``."""
    middle = sums // n
    near, rest = vectors - middle, sums - n * middle  # now 0 <= rest < n
    largest = int(np.abs(near).max(initial=0))
    if largest * max(largest, n) * len(sums) >= 2**62:
        near, rest = near.astype(object), rest.astype(object)
    squares, cross, last = (near * near).sum(1), near @ rest, sum(int(r) ** 2 for r in rest)
    return [n * n * int(a) - 2 * n * int(b) + last for a, b in zip(squares, cross)]


def whiten(
    vectors: DataFrame, components: int = 32, steps: int = STEPS, weigh_copies: bool = True,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """Project vectors on their leading components, each with variance 1.

    Entries are first rounded down to whole numbers of ``1 / steps``; all figures
    below are in these units. The fit covers all vectors, or each distinct one
    once if ``weigh_copies`` is false. Returns a row per vector: the id, ``n``
    (weight of the fit), ``deviation`` (exact sum over dimensions of the squared
    difference between ``n * x`` and the fit's sums; null beyond 38 digits),
    ``whitened`` (one value for each component, by falling variance),
    ``explained`` (each component's share of the variance) and
    ``identity_error`` (how far the covariance of the whitened vectors is from
    the identity matrix at most).

    Rows whose vector is null, empty, or holds null or non-finite entries are
    left out, as are vectors of another length than most. There are fewer
    components when the vectors span fewer dimensions; equal vectors have none.
    Rows that repeat or lack an id count like any others. Other columns are ignored.
    """
    entries = f"transform(`{vector_column}`, c -> cast(c as double))"
    finite = "size(entries) > 0 and forall(entries, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))"
    rows = vectors.select(F.col(id_column).alias("id"), F.expr(entries).alias("entries")).where(finite)
    rows = rows.select("id", F.transform("entries", lambda c: F.floor(c * steps)).alias("x"))
    groups = stored(rows.groupBy("x").agg(F.count("*").alias("copies")), "distinct-vectors")
    weight = F.col("copies") if weigh_copies else F.lit(1).cast("long")

    lengths = groups.groupBy(F.size("x").alias("size")).agg(F.sum("copies").alias("rows"), F.sum(weight).alias("n"))
    most = lengths.orderBy(F.desc("rows"), F.desc("size")).first()
    size, n = (most["size"], most["n"]) if most else (1, 1)
    fitted = groups.where(F.size("x") == size).withColumn("weight", weight)
    sums = _sums(fitted, "x", size, "long") if most else np.zeros(1, np.int64)
    mean = sums / n
    spread = covariance(fitted, "x", mean, n) if most else np.zeros((1, 1))
    values, axes = np.linalg.eigh(spread)
    leading = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > LEAST_SHARE * values.max()]
    scale = axes[:, leading] / np.sqrt(values[leading])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, "x", size)
            exact = [Decimal(d) if d < 10**38 else None for d in deviations(x, sums, n)]
            whitened = pa.array(list((x - mean) @ scale), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(exact, pa.decimal128(38)), whitened], [*batch.schema.names, "deviation", "whitened"])

    shape = "x array<long>, copies long, weight long, deviation decimal(38,0), whitened array<double>"
    done = stored(fitted.mapInArrow(project, shape), "whitened-vectors")
    error = 0.0
    if leading:
        centre = _sums(done, "whitened", len(leading), "double") / n
        error = float(np.abs(covariance(done, "whitened", centre, n) - np.eye(len(leading))).max())
    explained = F.lit([float(v) for v in values[leading] / np.trace(spread)]) if leading else F.expr("cast(array() as array<double>)")
    return join_groups(rows, done, ["x"], "copies").select(
        F.col("id").alias(id_column), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(error).alias("identity_error"),
    )
