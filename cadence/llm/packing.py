"""Pack tokenised documents into training sequences of a fixed length.

Every task tokenises its documents and packs the pieces by best fit, longest first. Nearly
full sequences are done. The others become items of the next round, where fewer tasks pack
them again, and so on until one task is left or nothing more fits together. Only underfull
sequences are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.storage import settle
from cadence.llm.tokens import encoder
from cadence.llm.words import blocks, text_buffer

#: Sequences filled to this share are done.
NEARLY_FULL = 0.995
#: Tokens that a task gathers before it packs them, and sequences that one packs in a later round.
GATHERED_TOKENS = 4_000_000
ROUND_ITEMS = 20_000


def best_fit(lengths: np.ndarray, room: int) -> np.ndarray:
    """The bin of each item: the longest items first, each into the fullest bin that holds it."""
    bins = np.zeros(len(lengths), np.int64)
    spaces: list[list[int]] = [[] for _ in range(room + 1)]
    free, made = 0, 0  # bit s of free: some bin has exactly s left
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        if fitting := free >> size:
            left = size + (fitting & -fitting).bit_length() - 1
            into = spaces[left].pop()
            if not spaces[left]:
                free ^= 1 << left
        else:
            left, into, made = room, made, made + 1
        bins[item] = into
        spaces[left - size].append(into)
        free |= 1 << (left - size)
    return bins


def _merge(items: pa.Table, room: int) -> pa.RecordBatch:
    """Pack rows ``used, ids, pieces`` into fewer rows of the same form."""
    items = items.combine_chunks()
    bins = best_fit(items.column("used").to_numpy(), room)
    order = np.argsort(bins, kind="stable")
    items, bins = items.take(pa.array(order)).combine_chunks(), bins[order]
    used = items.column("used").to_numpy().astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    ends = np.append(first, len(bins))
    total = np.concatenate([[0], np.cumsum(used)])
    before = total[:-1] - total[first][np.cumsum(np.diff(bins, prepend=-1) != 0) - 1]
    lists = items.column("pieces").chunk(0)
    counts = lists.value_lengths().to_numpy()
    at = np.concatenate([[0], np.cumsum(counts)])
    fields = dict(zip((f.name for f in lists.type.value_type), lists.flatten().flatten(), strict=True))
    fields["offset"] = pa.array((fields["offset"].to_numpy() + np.repeat(before, counts)).astype(np.int64))
    ids, _ = text_buffer(items.column("ids").chunk(0))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.diff(total[ends]).astype(np.int32)),
            pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((4 * total[ends]).astype(np.int32)), pa.py_buffer(ids)]),
            pa.ListArray.from_arrays(at[ends].astype(np.int32), pa.StructArray.from_arrays(list(fields.values()), list(fields))),
        ],
        names=["used", "ids", "pieces"],
    )


def _pieces(block: pa.RecordBatch, path: str, room: int) -> pa.RecordBatch:
    """One row per piece; of a longer document only the first piece may be short."""
    ids, at = encoder(path).encode(block.column("text"))
    sizes = np.diff(at)
    n = -(-sizes // room)
    doc = np.repeat(np.arange(len(sizes)), n)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
    end = sizes[doc] - room * (n[doc] - 1 - piece)
    start = np.maximum(end - room, 0)
    start = np.where(piece == 0, 0, start)
    used = end - start
    edges = np.concatenate([[0], np.cumsum(used)])
    fields = [block.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(used), pa.array(np.zeros(len(doc), np.int64))]
    pieces = pa.StructArray.from_arrays(fields, ["doc_id", "piece", "start", "length", "offset"])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(used.astype(np.int32)),
            pa.BinaryArray.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer((4 * edges).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]),
            pa.ListArray.from_arrays(np.arange(len(doc) + 1, dtype=np.int32), pieces),
        ],
        names=["used", "ids", "pieces"],
    )


def _small(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for k in range(0, batch.num_rows, 2000):
        yield batch.slice(k, 2000)


def _tokenise_and_pack(batches: Iterator[pa.RecordBatch], path: str, room: int) -> Iterator[pa.RecordBatch]:
    gathered, tokens = [], 0
    for block in blocks(batches):
        gathered.append(_pieces(block, path, room))
        tokens += sum(gathered[-1].column("used").to_numpy())
        if tokens >= GATHERED_TOKENS:
            yield from _small(_merge(pa.Table.from_batches(gathered), room))
            gathered, tokens = [], 0
    if gathered:
        yield from _small(_merge(pa.Table.from_batches(gathered), room))


def _pack_again(batches: Iterator[pa.RecordBatch], room: int) -> Iterator[pa.RecordBatch]:
    if gathered := [batch for batch in batches if batch.num_rows]:
        yield from _small(_merge(pa.Table.from_batches(gathered), room))


def pack_documents(docs: DataFrame, tokenizer: str, room: int = 1024) -> DataFrame:
    """Training sequences of at most ``room`` tokens from ``docs`` (``doc_id, text``).

    One row per sequence: ``sequence_id``, ``used`` (tokens), ``ids`` (little-endian unsigned
    32-bit token ids) and ``pieces``, an array of ``doc_id, piece, start, length, offset`` that
    says which part of which document lies where. ``tokenizer`` is the path of a byte-level BPE
    file for the tokenizers library. Each document ends with id 2; a null or empty text is
    that id alone. Documents are cut only if longer than ``room``. Repeated rows are packed as
    often as they occur; ``doc_id`` may be null.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"used int, ids binary, pieces array<struct<doc_id:{kind},piece:int,start:bigint,length:bigint,offset:bigint>>"
    packed = settle(docs.mapInArrow(partial(_tokenise_and_pack, path=tokenizer, room=room), schema))
    done, rest = _finished(packed, room)
    count = rest.count()
    while count > 1:
        tasks = -(-count // ROUND_ITEMS)
        packed = settle(rest.repartition(tasks).mapInArrow(partial(_pack_again, room=room), schema))
        full, rest = _finished(packed, room)
        done = done.union(full)
        before, count = count, rest.count()
        if tasks == 1 or count > 0.999 * before:
            break
    return done.union(rest).withColumn("sequence_id", F.monotonically_increasing_id())


def _finished(packed: DataFrame, room: int) -> tuple[DataFrame, DataFrame]:
    """Sequences that are nearly full or have no room for even the shortest one, and the others."""
    least = packed.where(F.col("used") < NEARLY_FULL * room).agg(F.min("used")).first()[0] or 0
    full = (F.col("used") >= NEARLY_FULL * room) | (F.col("used") + least > room)
    return packed.where(full), packed.where(~full)
