"""Cluster vectors of 64 whole numbers around centroids, with distances from bit counts.

Each bit plane of a vector, the same binary digit of all its 64 components, is packed into one
64-bit word. The product of two vectors is then the sum of 2^(i+j) times the number of bits
that plane i of one and plane j of the other share, which is exact, as are the distances. The
planes are packed once and serve every round. A round sends sums and counts per centroid to
the driver and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.storage import settle

WIDTH = 64
#: Components must lie within this bound, so that every squared distance fits 64 bits.
LARGEST = 2**27
ROWS = 4_096


def pack_planes(x: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes of rows of 64 whole numbers from 0 to 2^planes - 1, one 64-bit word each."""
    bits = (x[:, None, :] >> np.arange(planes)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of all rows of ``a`` with all rows of ``b``, both as bit planes."""
    total = np.zeros((len(a), len(b)), np.int64)
    for i in range(a.shape[1]):
        for j in range(b.shape[1]):
            total += np.bitwise_count(a[:, i, None] & b[:, j]).astype(np.int64) << (i + j)
    return total


def _planes_of(batch: pa.RecordBatch, planes: int) -> np.ndarray:
    return batch.column("planes").flatten().to_numpy().view(np.uint64).reshape(-1, planes)


def _pack(batches: Iterable[pa.RecordBatch], low: int, planes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, ROWS):
            part = batch.slice(k, ROWS)
            x = part.column("x").flatten().to_numpy().reshape(-1, WIDTH) - low
            words = pack_planes(x, planes).view(np.int64)
            at = pa.array(np.arange(len(x) + 1) * planes, pa.int32())
            lists = pa.ListArray.from_arrays(at, pa.array(words.ravel()))
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), lists, pa.array((x * x).sum(axis=1))], names=["vec_id", "planes", "norm"])


def _nearest(batch: pa.RecordBatch, centroids: np.ndarray, planes: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smallest of equally near ones) and its squared distance."""
    far = batch.column("norm").to_numpy()[:, None] + (centroids**2).sum(axis=1)
    far = far - 2 * products(_planes_of(batch, planes), pack_planes(centroids, planes))
    cluster = far.argmin(axis=1)
    return cluster, far[np.arange(len(far)), cluster]


def _sum_clusters(batches: Iterable[pa.RecordBatch], centroids: np.ndarray, planes: int) -> Iterator[pa.RecordBatch]:
    """Vectors per centroid and their sums per component (``place`` WIDTH holds the number)."""
    sums = np.zeros((len(centroids), WIDTH + 1), np.int64)
    for whole in batches:
        for k in range(0, whole.num_rows, ROWS):
            batch = whole.slice(k, ROWS)
            cluster, _ = _nearest(batch, centroids, planes)
            order = np.argsort(cluster, kind="stable")
            first = np.flatnonzero(np.diff(cluster[order], prepend=-1))
            met, words = cluster[order][first], _planes_of(batch, planes)[order]
            for i in range(planes):
                bits = np.unpackbits(np.ascontiguousarray(words[:, i]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                sums[met, :WIDTH] += np.add.reduceat(bits, first, axis=0, dtype=np.int64) << i
            sums[met, WIDTH] += np.diff(np.append(first, len(order)))
    cluster, place = np.nonzero(sums)
    yield pa.RecordBatch.from_pydict({"cluster": cluster, "place": place, "total": sums[cluster, place]})


def _assign(batches: Iterable[pa.RecordBatch], centroids: np.ndarray, planes: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for k in range(0, whole.num_rows, ROWS):
            batch = whole.slice(k, ROWS)
            cluster, far = _nearest(batch, centroids, planes)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(far)], names=["vec_id", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, scale: int = 256, seed: str = "2") -> tuple[DataFrame, DataFrame]:
    """Cluster the vectors of ``vectors`` (``vec_id, embedding``): a table of all vectors, ``vec_id,
    cluster, distance``, and one of the final centroids, ``cluster, centroid`` (an array).

    Components become whole numbers, ``floor(scale * x)``. The first centroids are the vectors
    whose ``<seed>:<vec_id>`` has the smallest SHA-256 (hex). Each round assigns every vector to
    the nearest centroid by squared distance, the smaller number on ties, and then moves each
    centroid to the mean of its vectors, rounded down; a centroid without vectors stays. Then
    vectors are assigned once more. ``distance`` is the squared one.

    Vectors that are null, have another length than 64, or hold null or non-finite components
    are left out. Repeated rows count as often as they occur; of equal ids the vector with the
    smaller components is a first centroid earlier, and null ids come last. With fewer vectors
    than ``clusters``, each starts a cluster; an empty table gives no rows. A scaled component
    beyond 2^27 raises an error, as distances would no longer fit 64 bits.
    """
    whole = F.col("embedding").cast("array<double>")
    sound = (F.size(whole) == WIDTH) & ~F.exists(whole, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    bounded = F.when(F.exists(whole, lambda x: F.abs(scale * x) > LARGEST), F.raise_error(F.lit("A vector's component is too large")))
    values = F.coalesce(bounded.cast("array<bigint>"), F.transform(whole, lambda x: F.floor(scale * x)))
    rows = vectors.where(sound).select("vec_id", values.alias("x"))

    ends = rows.agg(F.min(F.array_min("x")), F.max(F.array_max("x"))).first()
    low, high = (0, 0) if ends[0] is None else ends
    planes = max(1, (high - low).bit_length())
    kind = vectors.schema["vec_id"].dataType.simpleString()
    packed = settle(rows.mapInArrow(partial(_pack, low=low, planes=planes), f"vec_id {kind}, planes array<long>, norm long"))

    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(key.asc_nulls_last(), "x").limit(clusters).select("x").collect()
    centroids = np.array([r.x for r in first], np.int64).reshape(-1, WIDTH) - low
    for _ in range(rounds if len(centroids) else 0):
        move = partial(_sum_clusters, centroids=centroids, planes=planes)
        sums = packed.mapInArrow(move, "cluster long, place long, total long").groupBy("cluster", "place")
        found = {(r.cluster, r.place): int(r.total) for r in sums.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
        for cluster in range(len(centroids)):
            if members := found.get((cluster, WIDTH)):
                centroids[cluster] = [found.get((cluster, k), 0) // members for k in range(WIDTH)]

    shape = f"vec_id {kind}, cluster int, distance long"
    placed = packed.mapInArrow(partial(_assign, centroids=centroids, planes=planes), shape)
    final = [(cluster, values) for cluster, values in enumerate((centroids + low).tolist())]
    return settle(placed), vectors.sparkSession.createDataFrame(final, "cluster int, centroid array<long>")
