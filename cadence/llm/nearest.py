"""Approximate nearest neighbours by collision counting.

Every vector is projected on random lines, each line on its own sorted array. Around a
query's projections, windows grow round by round (virtual rehashing), and vectors that lie in
the windows of enough lines are verified by their true distance. The search ends when the
sought neighbours are within the radius that the windows stand for. It begins with the distance
of the nearest of some sampled vectors, as smaller windows would find too few.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.block_join import block_pairs
from cadence.llm.vector_links import matrix, usable

#: Lines to project on; half a window's width at radius 1; growth of the radius per round.
LINES, HALF_WIDTH, GROWTH = 128, 1.0, 1.15
#: Share of the lines on which two vectors one radius apart meet: P(|N(0, 1)| <= HALF_WIDTH).
MEET = 0.6827
#: Collisions that a vector needs: two standard deviations below what a true neighbour has.
NEEDED = int(LINES * MEET - 2 * (LINES * MEET * (1 - MEET)) ** 0.5)
QUERIES, VECTORS = 500, 20_000
#: Vectors of a block by which the first radius is judged.
SAMPLE = 1_000


def _distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(((queries[:, None] - vectors) ** 2).sum(axis=2))


def _windows(values: np.ndarray, at: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the window of each query (row) begins and ends on each line's sorted array."""
    low = [np.searchsorted(line, x - reach) for line, x in zip(values, at.T, strict=True)]
    high = [np.searchsorted(line, x + reach, "right") for line, x in zip(values, at.T, strict=True)]
    return np.column_stack(low), np.column_stack(high)


def _search(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its number, verified vectors and their distances. ``own`` marks per query
    the vectors that do not count."""
    lines = np.random.default_rng(7).standard_normal((vectors.shape[1], LINES))
    at, values = queries @ lines, (vectors @ lines).T
    order = np.argsort(values, axis=1)
    values = np.take_along_axis(values, order, axis=1)
    step = -(-len(vectors) // SAMPLE)
    near = np.array([np.where(skip, np.inf, _distances(query[None], vectors[::step])[0]).min() for query, skip in zip(queries, own[:, ::step], strict=True)])
    radius = np.where(np.isfinite(near), near, 0) + np.abs(values).max() * 1e-6 + 1e-12
    checked, hits = own.copy(), np.zeros(own.shape, np.uint8)
    found, far = [[] for _ in queries], [[] for _ in queries]
    open_queries = np.arange(len(queries))
    low = high = _windows(values, at, np.zeros(len(queries)))[0]
    while len(open_queries):
        lower, upper = _windows(values, at[open_queries], radius[open_queries] * HALF_WIDTH)
        still = []
        for q, a, b, c, d in zip(open_queries.tolist(), lower, low, high, upper, strict=True):
            grown = [order[i, x:y] for i in range(LINES) for x, y in ((a[i], b[i]), (c[i], d[i])) if x < y]
            if grown:
                hits[q] += np.bincount(np.concatenate(grown), minlength=len(vectors)).astype(np.uint8)
            new = np.flatnonzero((hits[q] >= NEEDED) & ~checked[q])
            checked[q, new] = True
            found[q].append(new)
            far[q].append(_distances(queries[q : q + 1], vectors[new])[0])
            known = np.concatenate(far[q])
            if checked[q].all() or (len(known) >= k and np.partition(known, k - 1)[k - 1] <= radius[q]):
                yield q, np.concatenate(found[q]), known
            else:
                still.append(q)
        going = np.isin(open_queries, still)
        open_queries, low, high = open_queries[going], np.minimum(lower, low)[going], np.maximum(upper, high)[going]
        radius *= GROWTH


def _nearest(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
            queries, vectors = matrix(left.values.field("vector")), matrix(right.values.field("vector"))
            asked, ids = left.values.field("node").to_numpy(), right.values.field("node").to_numpy()
            out = []
            for q, found, far in _search(queries, vectors, asked[:, None] == ids, k):
                best = np.lexsort((ids[found], far))[:k]
                out.append((np.full(len(best), asked[q]), ids[found][best], far[best]))
            columns = [pa.array(np.concatenate(x)) for x in zip(*out, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: about the ``k`` nearest of ``vectors`` to each query.

    Both tables have ``vec_id`` and ``embedding``. ``score`` is the Euclidean distance; ties go
    to the smaller id, and a query is no neighbour of itself. Null and zero vectors and those
    with null or non-finite components take no part; vectors of different lengths do not
    meet. Of rows that share an id, the vector with the smallest components counts. All vectors
    are searched, in blocks of queries against blocks of vectors.
    """
    sides = []
    for side in (queries, vectors):
        sound = side.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
        one = sound.groupBy(F.col("vec_id").alias("node")).agg(F.min(F.col("embedding").cast("array<double>")).alias("vector"))
        sides.append(one.select(F.size("vector").alias("dims"), "node", "vector"))
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = block_pairs(*sides, ["dims"], QUERIES, VECTORS, tasks)
    found = pairs.mapInArrow(partial(_nearest, k=k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
