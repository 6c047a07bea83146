"""Near-duplicate vectors through a forest of random-projection trees.

Trees split vectors at the median of a random direction, again and again; those
close to a split go to both sides (spill). Vectors are compared inside leaves,
and over many trees close pairs meet with near certainty. The upper levels are
fitted on a bounded sample and route every vector to a cell; each cell is then
split further by the task that holds it.

Leaves only tell which vectors hang together. A group can be much larger than a
leaf, so each one is then compared whole, in blocks dealt over tasks, and its
links are counted there without being written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.components import components
from blotter.session import stored

TREES = 8
SPILL = 0.05  # share of a node's vectors on each side of a split that go both ways
LEAF_ROWS = 256
CELL_ROWS = 20_000
SAMPLE_ROWS = 20_000
BLOCK_ROWS = 10_000  # of a group; a task compares two blocks at most
SHARED_TASKS = 4096  # over which groups of one block are dealt


def _split(rows: np.ndarray, direction: np.ndarray) -> tuple[float, float, np.ndarray]:
    """Lower and upper edge of the spill zone, and each row's projection."""
    along = rows @ direction
    low, high = np.quantile(along, [0.5 - SPILL, 0.5 + SPILL])
    return low, high, along


def fit_cells(sample: np.ndarray, depth: int, seed: int) -> list[tuple[np.ndarray, float, float]]:
    """The splits of a tree's upper levels, as a heap (children of i: 2i + 1, 2i + 2)."""
    draw, nodes, rows = np.random.default_rng(seed), [], [sample]
    for i in range(2**depth - 1):
        direction = draw.standard_normal(sample.shape[1])
        low, high, along = _split(rows[i], direction) if len(rows[i]) else (0.0, 0.0, np.zeros(0))
        nodes.append((direction, low, high))
        rows += [rows[i][along <= high], rows[i][along >= low]]
    return nodes


def leaves(vectors: np.ndarray, seed: int) -> Iterator[np.ndarray]:
    """Row numbers of each leaf below a cell."""
    draw, open_nodes = np.random.default_rng(seed), [np.arange(len(vectors))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= LEAF_ROWS:
            yield rows
            continue
        low, high, along = _split(vectors[rows], draw.standard_normal(vectors.shape[1]))
        sides = [rows[along <= high], rows[along >= low]]
        if max(map(len, sides)) > 0.9 * len(rows):  # ties: cut by number, with the same overlap
            order, edge = np.argsort(along, kind="stable"), int(len(rows) * SPILL)
            sides = [rows[order[: len(rows) // 2 + edge]], rows[order[len(rows) // 2 - edge :]]]
        open_nodes += sides


def _unit(vectors: pd.Series) -> np.ndarray:
    out = np.stack(vectors.to_numpy()).astype(float)
    out /= np.abs(out).max(1, keepdims=True)  # squares of extreme numbers would overflow
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def joined_rows(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the first row reachable from it."""
    first, before = np.arange(len(linked)), None
    linked = linked | np.eye(len(linked), dtype=bool)
    while before is None or (first != before).any():
        before, first = first, np.where(linked, first, len(linked)).min(1, initial=len(linked))
    return first


def count_links(rows: np.ndarray, n: np.ndarray, least_cosine: float, split: int | None = None) -> np.ndarray:
    """How many vectors each row links with, where row i stands for ``n[i]`` equal ones.

    With ``split``, the rows before it are compared only with those from it on.
    """
    counts, step = np.zeros(len(rows), np.int64), 512
    end = len(rows) if split is None else split
    for at in range(0, end, step):
        own, others = slice(at, min(at + step, end)), slice(at if split is None else split, None)
        linked = rows[own] @ rows[others].T >= least_cosine
        if split is None:
            linked = np.triu(linked, 1)
        counts[own] += np.where(linked, n[others], 0).sum(1)
        counts[others] += np.where(linked, n[own, None], 0).sum(0)
    return counts


def vector_duplicates(vectors: DataFrame, least_cosine: float = 0.98, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is ``least_cosine`` or more.

    Cosines are computed in double precision. Returns a row per input row: the
    id, ``n_links`` (other vectors linked with it directly), ``component_id``
    (smallest id reachable by links, itself included) and ``kept`` (it is that
    id). Within a component all pairs are compared, so the work grows with the
    square of its size. Links are missed only between components that no leaf
    of any tree joins; tests hold recall against a comparison of all pairs.

    Vectors that are null, empty, zero, or hold null or non-finite components,
    and those without a label or id, are linked with nothing. Vectors of
    different lengths never link. Equal vectors are compared once; rows that
    repeat an id count as links of each other. Other columns are ignored.
    """
    numbers = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), numbers.alias("vector"), F.col(label_column).alias("label"))
    finite = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    rows = stored(rows.withColumn("usable", F.coalesce(F.expr(f"id is not null and label is not null and {finite}"), F.lit(False))), "vectors")
    same = ["label", "vector"]
    classes = stored(rows.where("usable").groupBy(same).agg(F.min("id").alias("class_id"), F.count("*").alias("n")), "vector-classes")
    sizes = classes.groupBy("label", F.size("vector").alias("size")).agg(F.count("*").alias("n")).groupBy("size").agg(F.max("n").alias("n")).collect()

    links = None
    for size, most in ((r["size"], r["n"]) for r in sizes):
        own = classes.where(F.size("vector") == size).select("class_id", "label", "vector", "n")
        found = _links(own, size, most, least_cosine)
        links = found if links is None else links.unionByName(found)
    if links is None:
        links = vectors.sparkSession.createDataFrame([], "a long, b long")
    joined = components(links).withColumnRenamed("id", "class_id")
    others = _others(classes.join(joined, "class_id"), least_cosine)
    facts = classes.join(others, "class_id", "left").join(joined, "class_id", "left").select(
        *same, (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component_id", "class_id").alias("component_id")
    )
    alone = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    linked = rows.where("usable").join(facts, same).select("id", "n_links", "component_id")
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))
    return alone.unionByName(linked).select(F.col("id").alias(id_column), "n_links", "component_id", kept.alias("kept"))


def _links(classes: DataFrame, size: int, most: int, least_cosine: float) -> DataFrame:
    """Pairs that join different vectors of ``size`` numbers, directly or through others.

    Each leaf gives fewer pairs than it has rows. ``most`` is the largest label's count.
    """
    depth = max(0, int(np.ceil(np.log2(max(1, most) / CELL_ROWS))))
    total = classes.count()
    sample = np.zeros((0, size))
    if depth:
        drawn = classes.select("vector").where(F.pmod(F.xxhash64("vector"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, SAMPLE_ROWS / total)))
        sample = np.array([r.vector for r in drawn.collect()]).reshape(-1, size)
        sample /= np.linalg.norm(sample / np.abs(sample).max(1, keepdims=True), axis=1, keepdims=True) * np.abs(sample).max(1, keepdims=True)
    forest = [fit_cells(sample, depth, seed) for seed in range(TREES)]

    def route(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = _unit(part["vector"])
            for tree, nodes in enumerate(forest):
                at = [(0, np.arange(len(part)))]
                while at:
                    node, own = at.pop()
                    if node >= len(nodes):
                        yield part.iloc[own].assign(tree=tree, cell=node)
                        continue
                    direction, low, high = nodes[node]
                    along = rows[own] @ direction
                    at += [(2 * node + 1, own[along <= high]), (2 * node + 2, own[along >= low])]

    def compare(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("class_id", ignore_index=True)
        rows, ids = _unit(part["vector"]), part["class_id"].to_numpy()
        pairs = [np.zeros((0, 2), np.int64)]
        for leaf in leaves(rows, int(key[1])):
            leaf = np.sort(leaf)
            linked = rows[leaf] @ rows[leaf].T >= least_cosine
            np.fill_diagonal(linked, False)
            linked |= linked.T
            some = np.flatnonzero(linked.any(1))
            first = some[joined_rows(linked[np.ix_(some, some)])]
            pairs.append(np.stack([leaf[first], leaf[some]], 1)[first != some])
        a, b = np.unique(np.concatenate(pairs), axis=0).T
        return pd.DataFrame({"a": ids[a], "b": ids[b]})

    label = classes.schema["label"].dataType.simpleString()
    cells = classes.mapInPandas(route, f"class_id long, label {label}, vector array<double>, n long, tree int, cell long")
    return cells.groupBy("label", "tree", "cell").applyInPandas(compare, "a long, b long")


def _others(members: DataFrame, least_cosine: float) -> DataFrame:
    """``others``: how many vectors of its component each class links with.

    A component of more than ``BLOCK_ROWS`` classes is dealt into blocks, and
    every two blocks meet in a task of their own; smaller ones share tasks.
    """
    sizes = members.groupBy("component_id").agg(F.count("*").alias("size"))
    large = sizes.where(F.col("size") > BLOCK_ROWS).select("component_id", F.ceil(F.col("size") / BLOCK_ROWS).alias("blocks"))
    dealt = members.select("component_id", "class_id", "vector", "n").join(F.broadcast(large), "component_id", "left")
    dealt = dealt.withColumn("block", F.coalesce(F.pmod(F.xxhash64("class_id"), "blocks"), F.lit(0)))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col("blocks") - 1, F.lit(0)))))
    task = F.when(F.col("blocks").isNull(), F.pmod(F.xxhash64("component_id"), F.lit(SHARED_TASKS))).otherwise(F.col("component_id"))
    dealt = dealt.select(task.alias("task"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "component_id", "class_id", "vector", "n")

    def count(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["component_id", "block", "class_id"], ignore_index=True)
        n, others = part["n"].to_numpy(), np.zeros(len(part), np.int64)
        split = int((part["block"] == key[1]).sum()) if key[1] < key[2] else None  # two blocks are always of one component
        edges = np.flatnonzero(np.diff(part["component_id"].to_numpy())) + 1
        for start, end in zip([0, *edges], [*edges, len(part)]):
            others[start:end] = count_links(_unit(part["vector"][start:end]), n[start:end], least_cosine, split)
        return pd.DataFrame({"class_id": part["class_id"], "others": others})

    counted = dealt.groupBy("task", "low", "high").applyInPandas(count, "class_id long, others long")
    return counted.groupBy("class_id").agg(F.sum("others").alias("others"))
