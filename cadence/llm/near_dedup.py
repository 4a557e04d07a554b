"""Near-duplicate documents by b-bit MinHash and an exact check on full shingle sets.

Documents with equal shingle sets form a class, and only classes are compared. Each class
has many minima of its set: groups of them, hashed to bands, bring candidates together, and
the low bits of all of them, packed into a few integers, estimate the similarity of a pair
by counting equal bits, less those that agree by chance. Pairs that may reach the threshold
are checked on the full sets.

Pairs within a band's bucket are not all listed. First every member is compared with the
bucket's smallest one, which joins large groups of near copies. Then only members of a
bucket that are still in different components are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.block_join import block_pairs
from cadence.llm.components import connected_components
from cadence.llm.storage import settle
from cadence.llm.words import LOWER, Words, blocks, hash_runs, mix

#: Minima per text, of which the first BANDS * ROWS also make bands; bits kept of each.
MINIMA, BANDS, ROWS, BITS = 1536, 32, 6, 2
#: Members of a bucket that are compared with as many others at a time.
BLOCK = 1_000
PROFILE = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature array<long>"


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles."""
    words = Words(texts, LOWER)
    hashes, counts = words.hashes(), words.counts()
    at = np.flatnonzero(words.rooms() >= width)
    runs, first = hash_runs(hashes, at, width), np.searchsorted(at, words.first)
    for i, n in enumerate(counts.tolist()):
        if n >= width:
            yield np.unique(runs[first[i] : first[i + 1]])
        else:
            yield hash_runs(hashes, words.first[i : i + 1], n, seed=1 + n) if n else np.zeros(0, np.uint64)


def _minima(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least, room = np.full(len(factors), 2**32 - 1, np.uint32), np.empty((64, len(factors)), np.uint32)
    for k in range(0, len(low), len(room)):
        part = low[k : k + len(room), None]
        hashed = np.multiply(part, factors, out=room[: len(part)])
        hashed += shifts
        np.minimum(least, hashed.min(axis=0), out=least)
    return least


def _profiles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    seeds = mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64))
    factors, shifts = (seeds[:MINIMA] | np.uint64(1)).astype(np.uint32), seeds[MINIMA:].astype(np.uint32)
    for block in blocks(batches):
        n = block.num_rows
        sizes, sums = np.zeros(n, np.int64), np.zeros((2, n), np.uint64)
        banded, low = np.zeros((n, BANDS * ROWS), np.uint64), np.zeros((n, MINIMA), np.uint8)
        for i, shingles in enumerate(_shingle_sets(block.column("text"), width)):
            sizes[i] = len(shingles)
            sums[:, i] = shingles.sum(), mix(shingles ^ np.uint64(7)).sum()
            seen = mix(_minima(shingles, factors, shifts).astype(np.uint64))
            banded[i], low[i] = seen[: BANDS * ROWS], seen.astype(np.uint8)
        bands = np.zeros((n, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for k in range(ROWS):
            bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + banded[:, k::ROWS])
        planes = [np.packbits(low >> b & 1, axis=1).view(np.int64) for b in range(BITS)]
        lists = [pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * x.shape[1], x.ravel()) for x in (bands.view(np.int64), np.hstack(planes))]
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(sizes), *map(pa.array, sums.view(np.int64)), *lists],
            names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"],
        )


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        sets = [x.view(np.int64) for x in _shingle_sets(block.column("text"), width)]
        ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
        shingles = pa.ListArray.from_arrays(ends, np.concatenate(sets))
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), shingles], names=["node", "shingles"])


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity from two packed signatures: the share of minima whose low bits all
    agree, corrected for chance agreement."""
    words, differ = MINIMA // 64, F.lit(0)
    for w in range(words):
        planes = [a[p * words + w].bitwiseXOR(b[p * words + w]) for p in range(BITS)]
        differ += F.bit_count(reduce(Column.bitwiseOR, planes))
    chance = 2.0**-BITS
    return (1 - differ / MINIMA - chance) / (1 - chance)


def least_estimate(percent: int) -> float:
    """An estimate that a pair at the threshold exceeds: four standard deviations below it."""
    least, chance = percent / 100, 2.0**-BITS
    agree = least + (1 - least) * chance
    return least - 4 * (agree * (1 - agree) / MINIMA) ** 0.5 / (1 - chance)


def _members(rows: pa.StructArray) -> tuple[np.ndarray, ...]:
    lists = (rows.field(c).flatten().to_numpy().view(np.uint64).reshape(len(rows), -1) for c in ("signature", "bands"))
    return rows.field("node").to_numpy(), rows.field("part").to_numpy(), rows.field("here").to_numpy().view(np.uint64), *lists


def _across(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Pairs of a block that are in different components and may reach the threshold. A pair
    that shares several bands is given in the first of them only."""
    chance, words = 2.0**-BITS, MINIMA // 64
    most = MINIMA * (1 - chance - least * (1 - chance))  # differing minima
    for batch in batches:
        for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
            (a, part_a, here, x, bands_a), (b, part_b, _, y, bands_b) = _members(left.values), _members(right.values)
            for k in range(0, len(a), 100):
                differ = np.zeros((len(a[k : k + 100]), len(b)), np.int64)
                for w in range(words):
                    planes = (x[k : k + 100, None, p * words + w] ^ y[:, p * words + w] for p in range(BITS))
                    differ += np.bitwise_count(reduce(np.bitwise_or, planes))
                i, j = np.nonzero((differ <= most) & (part_a[k : k + 100, None] < part_b))
                i += k
                first = (bands_a[i] == bands_b[j]).argmax(axis=1)
                once = bands_a[i, first] == here[i]
                low, high = np.minimum(a[i], b[j])[once], np.maximum(a[i], b[j])[once]
                yield pa.RecordBatch.from_pydict({"a": pa.array(low), "b": pa.array(high)})


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` whose full sets reach the threshold."""
    for side in "ba":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - F.col("shared")
    return pairs.withColumn("shared", shared).where(100 * F.col("shared") >= percent * union).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Texts are compared as sets of ``width``-word shingles, ASCII letters in lower case; a
    shorter text is one shingle. Texts are linked when their sets' Jaccard similarity is
    ``percent`` or more, and ``component_id`` is the smallest id that links reach. Null texts
    and texts without words have no shingles and link with nothing. Rows that share an id
    count as one document; a row without id stays alone, with a null ``component_id``, and is
    kept. A pair just at 80 % is missed by the bands or the estimate with a
    probability of 1 in 10,000, a closer one far less often.
    """
    texts = docs.select("doc_id", "text")
    profile = settle(texts.mapInArrow(partial(_profiles, width=width), PROFILE))
    same = ["set_a", "set_b", "n_shingles"]
    compared = profile.where("n_shingles > 0 and doc_id is not null")
    classes = settle(compared.groupBy(*same, "bands", "signature").agg(F.min("doc_id").alias("node")))

    banded = classes.select("node", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1")
    members = settle(banded.join(heads.drop("n"), "band"))
    crowded = members.select(F.col("node").alias("doc_id")).distinct()
    sets = settle(texts.join(crowded, "doc_id").mapInArrow(partial(_sets, width=width), "node long, shingles array<long>").dropDuplicates(["node"]))

    tried = members.where("node != head").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct()
    for side in "ab":
        tried = tried.join(classes.select(F.col("node").alias(side), F.col("signature").alias(f"signature_{side}")), side)
    estimate = estimated_similarity(F.col("signature_a"), F.col("signature_b"))
    tried = settle(tried.where(estimate >= least_estimate(percent)).select("a", "b"))
    roots = connected_components(settle(_linked(tried, sets, percent)))

    # Buckets that still hold several components: their members are compared in blocks.
    placed = members.join(roots, "node", "left").select("band", "node", F.coalesce("root", "node").alias("part"))
    apart = placed.groupBy("band").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x != y")
    placed = settle(placed.join(apart.select("band"), "band").join(classes.select("node", "signature", "bands"), "node"))
    placed = placed.withColumn("here", F.col("band"))
    across = block_pairs(placed, placed, ["band"], BLOCK, BLOCK).mapInArrow(partial(_across, least=least_estimate(percent)), "a long, b long")
    across = settle(across.join(tried, ["a", "b"], "left_anti"))
    roots = connected_components(roots.toDF("a", "b").union(_linked(across, sets, percent)))

    placed = classes.join(roots, "node", "left").select(*same, F.coalesce("root", "node").alias("found"))
    result = profile.join(settle(placed), same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
