"""All pairs of vectors within a distance, as an exact metric range join.

Unit vectors with a cosine of c are sqrt(2 - 2c) apart, so a cosine threshold is a radius.
Some vectors of each label serve as pivots, and every vector is at home in the cell of its
nearest one. By the triangle inequality a vector within the radius of some vector at home in
another cell is nearly as close to that cell's pivot as to its own; it visits those cells.
Each cell then compares its own vectors with all vectors in it, without regard to others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.block_join import block_pairs
from cadence.llm.components import connected_components
from cadence.llm.storage import settle
from cadence.operators.joins import sized_broadcast

#: Vectors per pivot, and pivots per label at most.
CELL, PIVOTS = 4_000, 64
BLOCK = 2_000


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only, one of them not zero."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~broken & F.exists(vector, lambda x: x != 0)


def matrix(lists: pa.Array) -> np.ndarray:
    """Equally long lists of numbers as rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), -1)


def units(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells(batches: Iterator[pa.RecordBatch], radius: float) -> Iterator[pa.RecordBatch]:
    """Each vector in its own cell and in those it visits."""
    for batch in batches:
        keys = np.array(batch.column("kind").to_numpy())
        for kind in np.unique(keys):
            rows = batch.filter(pa.array(keys == kind))
            vectors = units(matrix(rows.column("vector")))
            pivots = units(matrix(rows.column("pivots")[0].values))
            far = np.sqrt(np.maximum(2 - 2 * vectors @ pivots.T, 0))
            home = far.argmin(axis=1)
            at, cell = np.nonzero(far <= far.min(axis=1, keepdims=True) + 2 * radius + 1e-6)
            picked = rows.select(["kind", "node", "copies", "vector"]).take(pa.array(at))
            yield picked.append_column("cell", pa.array(cell.astype(np.int32))).append_column("home", pa.array(home[at] == cell))


def local_roots(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n - 1, the smallest one that the links i-j reach."""
    root = np.arange(n)
    while len(i) and (root[i] != root[j]).any():
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, root[i], low)
        np.minimum.at(root, root[j], low)
        root = root[root]
    return root


def _fields(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return rows.field("node").to_numpy(), rows.field("copies").to_numpy(), units(matrix(rows.field("vector")))


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """For each linked vector of a block, its links found there (if it is at home) and the
    smallest vector they reach; the block's links need not be listed."""
    for batch in batches:
        for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
            (a, _, x), (b, copies, y) = _fields(left.values), _fields(right.values)
            i, j = np.nonzero((x @ y.T >= cosine) & (a[:, None] != b))
            nodes, at = np.unique(np.concatenate([a[i], b[j]]), return_inverse=True)
            root = local_roots(at[: len(i)], at[len(i) :], len(nodes))
            links = np.bincount(at[: len(i)], copies[j], minlength=len(nodes)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"node": pa.array(nodes), "root": pa.array(nodes[root]), "links": pa.array(links)})


def link_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Vectors are linked when their labels are equal and their cosine is at least ``cosine``.
    ``component_id`` is the smallest id that links reach. Null labels, null and zero vectors
    and those with null or non-finite components link with nothing, nor do vectors of
    different lengths. Equal vectors are compared once for all of them, and each counts.
    """
    radius = (2 - 2 * cosine) ** 0.5
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.withColumn("kind", F.when(usable(F.col("vector")) & F.col("label").isNotNull(), F.xxhash64("label", F.size("vector"))))
    classes = rows.where("kind is not null and vec_id is not null").groupBy("kind", "vector")
    classes = settle(classes.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))

    # Pivots: the vectors with the smallest hashes, more of them for larger labels.
    kinds = classes.groupBy("kind").agg(F.least(F.ceil(F.count("*") / CELL), F.lit(PIVOTS)).alias("cells"))
    picked = classes.withColumn("turn", F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("node"), "node")))
    picked = picked.where(f"turn <= {PIVOTS}").join(kinds, "kind").where("turn <= cells")
    pivots = settle(picked.groupBy("kind").agg(F.collect_list("vector").alias("pivots")))
    shape = "kind long, node long, copies long, vector array<double>, cell int, home boolean"
    placed = settle(classes.join(sized_broadcast(pivots), "kind").mapInArrow(partial(_cells, radius=radius), shape))

    blocks = block_pairs(placed.where("home").drop("home"), placed.drop("home"), ["kind", "cell"], BLOCK, BLOCK)
    found = settle(blocks.mapInArrow(partial(_compare, cosine=cosine), "node long, root long, links long"))
    roots = connected_components(found, "node", "root")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = classes.join(counts, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    result = rows.join(settle(classes.drop("node")), ["kind", "vector"], "left")
    component = F.coalesce("root", "vec_id")
    return result.select(
        "vec_id",
        F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
