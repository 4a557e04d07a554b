"""Remove passages that occur more than once anywhere in a corpus.

A passage of ``length`` words that occurs twice may begin at any word of either text, so
hashing every position would be the plain way. Difference-cover anchors need a fraction of
that: shorter windows are hashed only where the position modulo a period lies in a
difference cover. For any two positions some common shift brings both into the cover, so
every long match shares at least one aligned anchor. Anchors found more than once are then
extended to all full windows around them, and the windows decide.

Both steps compare hashes by an ordinary shuffle. Copies within one block of texts are
recognised before it and only one of them is sent under its hash, so a passage that a third
of all documents repeat never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.storage import settle
from cadence.llm.words import Words, blocks, hash_runs, mix

#: Difference covers: every residue modulo the period is a difference of two members.
COVERS = {3: [0, 1], 7: [0, 1, 3], 13: [0, 1, 3, 9], 21: [0, 1, 4, 14, 16], 31: [0, 1, 3, 8, 12, 18]}
FOUND = "h long, h2 int, row_key long, pos int, sure boolean"


def cover_for(length: int) -> tuple[int, list[int], int]:
    """Period, cover and anchor length for matches of ``length`` words (at least 1)."""
    period = max((p for p in COVERS if p <= 0.6 * length + 1), default=1)
    return period, COVERS.get(period, [0]), length - period + 1


def _announce(h: np.ndarray, h2: np.ndarray, keys: np.ndarray, pos: np.ndarray) -> pa.RecordBatch:
    """Rows for the shuffle. Hashes seen twice in this block are sure; one row keeps the hash
    for other blocks to meet, and the others travel under scattered ones."""
    order = np.argsort(h, kind="stable")
    h, h2, keys, pos = h[order], h2[order], keys[order], pos[order]
    same = (h[1:] == h[:-1]) & (h2[1:] == h2[:-1])
    later = np.concatenate([[False], same]) if len(h) else np.zeros(0, bool)
    sure = later | np.concatenate([same, [False]]) if len(h) else later
    h = np.where(later, mix(h ^ mix(keys.view(np.uint64) + pos.astype(np.uint64))), h)
    return pa.RecordBatch.from_arrays(
        [pa.array(h.view(np.int64)), pa.array(h2.astype(np.int32)), pa.array(keys), pa.array(pos.astype(np.int32)), pa.array(sure)],
        names=["h", "h2", "row_key", "pos", "sure"],
    )


def _anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    period, cover, size = cover_for(length)
    for block in blocks(batches):
        words = Words(block.column("text"))
        row, room = words.row_of(), words.rooms()
        pos = np.arange(len(row)) - words.first[row]
        at = np.flatnonzero((room >= size) & np.isin(pos % period, cover))
        keys = block.column("row_key").to_numpy()[row[at]]
        yield _announce(hash_runs(words.hashes(), at, size), np.zeros(len(at)), keys, pos[at])


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """All windows of ``length`` words that hold one of the text's repeated anchors."""
    period, _, _ = cover_for(length)
    for block in blocks(batches):
        words = Words(block.column("text"))
        row, room = words.row_of(), words.rooms()
        at = _listed(block.column("spots"), words.first)
        near = np.zeros(len(row) + 1, np.int64)
        np.add.at(near, np.maximum(at - period + 1, words.first[row[at]]), 1)
        np.add.at(near, at + 1, -1)
        at = np.flatnonzero((np.cumsum(near)[:-1] > 0) & (room >= length))
        hashes = words.hashes()
        other = (hash_runs(hashes, at, length, seed=1) >> np.uint64(33)).astype(np.int64)
        keys = block.column("row_key").to_numpy()[row[at]]
        yield _announce(hash_runs(hashes, at, length), other, keys, at - words.first[row[at]])


def _listed(lists: pa.Array, first: np.ndarray) -> np.ndarray:
    """Word indexes in the slice of the positions listed per text."""
    n = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(first[:-1], n)


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Take the words of the listed windows out of each text, with the white space after them."""
    for block in blocks(batches):
        texts = block.column("text")
        words = Words(texts)
        starts = _listed(block.column("spots"), words.first)
        change = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + length, -1)
        gone = np.cumsum(change)[:-1] > 0
        row = words.row_of()
        upto = np.minimum(np.append(words.starts[1:], len(words.data)), words.at[row + 1])
        edge = np.zeros(len(words.data) + 1, np.int8)
        edge[words.starts[gone]] += 1
        edge[upto[gone]] -= 1
        keep = np.cumsum(edge, dtype=np.int8)[:-1] == 0
        offsets = np.concatenate([[0], np.cumsum(keep)])[words.at].astype(np.int32)
        missing = texts.is_valid().to_numpy(zero_copy_only=False)
        cut = pa.StringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(words.data[keep]), pa.array(missing).buffers()[1]
        )
        removed = np.bincount(row[gone], minlength=len(texts))
        columns = {n: block.column(n) for n in block.schema.names if n not in ("row_key", "spots")}
        columns |= {"text": cut, "n_words": pa.array(words.counts()), "n_removed": pa.array(removed)}
        yield pa.RecordBatch.from_pydict(columns)


def _found_again(found: DataFrame) -> DataFrame:
    """Positions per row whose hash occurs elsewhere too."""
    times = F.count("*").over(Window.partitionBy("h", "h2"))
    again = found.withColumn("times", times).where(F.col("sure") | (F.col("times") > 1))
    return again.groupBy("row_key").agg(F.collect_set("pos").alias("spots"))  # copies of a row share its key


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Cut every word that lies in a passage of ``length`` words occurring elsewhere.

    ``docs`` needs a column ``text``; all columns return, with ``n_words`` and ``n_removed``
    (columns of these names are replaced, and ``row_key`` and ``spots`` dropped). Every occurrence goes, also within one text, and
    passages are judged on the texts as given. Words are compared unchanged. A null text
    stays null and has no words; a text shorter than ``length`` words stays as it is; a row
    that is repeated counts as another occurrence. The rest of a text keeps its white space.
    """
    docs = docs.drop("n_words", "n_removed", "row_key", "spots")
    schema = docs.schema
    keyed = docs.withColumn("row_key", F.xxhash64(*[c for c, kind in docs.dtypes if not kind.startswith(("map", "variant"))]))
    anchors = keyed.select("row_key", "text").mapInArrow(partial(_anchors, length=length), FOUND)
    near = keyed.select("row_key", "text").join(settle(_found_again(anchors)), "row_key")
    windows = near.mapInArrow(partial(_windows, length=length), FOUND)
    marked = keyed.join(settle(_found_again(windows)), "row_key", "left")
    result = schema.add("n_words", "long").add("n_removed", "long")
    return marked.mapInArrow(partial(_cut, length=length), result)
