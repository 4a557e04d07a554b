"""Token ids of documents in files that allow short documents to be read alone.

Every document's ids are compressed on their own, as a Zstandard frame. Short frames would
compress badly, so all of them share a dictionary trained on serialised id arrays. A folder
of token files holds three Parquet tables:

* ``dictionary``: ``hash`` (SHA-256, hex), ``content`` and ``width``, the bytes of one id;
* ``blocks``: about a megabyte of frames each, in ascending order of document ids, with the
  dictionary's hash and an index that says where each document's frame lies;
* ``shards``: how many ids come before each shard, a run of blocks written by one task.

To read a document, Spark finds its block by the id range in the file's statistics, and only
that document's frame is decompressed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.storage import settle
from cadence.llm.tokens import encoder
from cadence.llm.words import blocks

#: The dictionary is trained on about so many documents, none longer than so many characters.
SAMPLE, SAMPLE_CHARS = 2_000, 20_000
DICTIONARY_BYTES = 65_536
#: Frames of a block, in bytes and in number; a larger frame is a block of its own.
BLOCK_BYTES, BLOCK_DOCUMENTS = 1_000_000, 4_096
LEVEL = 3


def _width(tokenizer: str) -> int:
    """Bytes of one id: two if the vocabulary allows."""
    return 2 if encoder(tokenizer).vocabulary <= 65_536 else 4


def _serialised(texts: pa.Array, tokenizer: str) -> Iterator[tuple[int, bytes]]:
    """Number of ids and little-endian ids of each text."""
    ids, at = encoder(tokenizer).encode(texts)
    data = ids.astype(f"<u{_width(tokenizer)}")
    for begin, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        yield end - begin, data[begin:end].tobytes()


def _train(batches: Iterable[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    samples = [data for block in blocks(batches) for _, data in _serialised(block.column("text"), tokenizer)]
    try:
        content = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to learn from: the samples themselves serve
        content = b"".join(samples)[:DICTIONARY_BYTES]
    yield pa.RecordBatch.from_pydict({"content": [content]})


def _compress(batches: Iterable[pa.RecordBatch], tokenizer: str, dictionary: bytes) -> Iterator[pa.RecordBatch]:
    shared = zstandard.ZstdCompressionDict(dictionary)
    shared.precompute_compress(level=LEVEL)
    press = zstandard.ZstdCompressor(dict_data=shared)
    for block in blocks(batches):
        counts, frames = zip(*((n, press.compress(data)) for n, data in _serialised(block.column("text"), tokenizer)), strict=True)
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(counts, pa.int64()), pa.array(frames, pa.binary())], names=["doc_id", "n_tokens", "frame"]
        )


def _bind(batches: Iterable[pa.RecordBatch], dictionary: str) -> Iterator[pa.RecordBatch]:
    """Join the sorted frames of one shard to blocks."""
    before = 0
    for batch in batches:
        docs, shards = batch.column("doc_id"), batch.column("shard")
        counts, frames = batch.column("n_tokens").to_numpy(), batch.column("frame")
        sizes = np.array([len(frame.as_buffer()) for frame in frames], np.int64)
        total = np.concatenate([[0], np.cumsum(sizes)])
        starts = before + np.cumsum(counts) - counts
        before += int(counts.sum())
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(total, total[begin] + BLOCK_BYTES, "right")) - 1
            end = min(max(end, begin + 1), begin + BLOCK_DOCUMENTS, batch.num_rows)
            rows = slice(begin, end)
            fields = {
                "doc_id": docs.slice(begin, end - begin),
                "offset": pa.array(total[rows] - total[begin]),
                "size": pa.array(sizes[rows]),
                "start": pa.array(starts[rows]),
                "n_tokens": pa.array(counts[rows]),
            }
            index = pa.StructArray.from_arrays(list(fields.values()), list(fields))
            yield pa.RecordBatch.from_arrays(
                [
                    shards.slice(begin, 1),
                    docs.slice(begin, 1),
                    docs.slice(end - 1, 1),
                    pa.array([int(counts[rows].sum())]),
                    pa.array([dictionary]),
                    pa.ListArray.from_arrays(pa.array([0, end - begin], pa.int32()), index),
                    pa.array([b"".join(frames.slice(begin, end - begin).to_pylist())], pa.binary()),
                ],
                names=["shard", "first_doc", "last_doc", "n_tokens", "dictionary", "documents", "frames"],
            )
            begin = end


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode every text of ``docs`` (``doc_id, text``) and write the ids to the new folder ``path``.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library; each document is closed
    by id 2. Documents lie in ascending order of ``doc_id``, null ids first. Repeated ids are
    written as often as they occur, and a null or empty text is its closing id alone. Other
    columns are ignored. An empty table gives empty files. Texts are shuffled as frames only.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    short = docs.where(F.length("text").between(1, SAMPLE_CHARS)).select("text")
    sample = short.sample(min(1.0, SAMPLE / max(docs.count(), 1)), seed=1).repartition(1)
    trained = sample.mapInArrow(partial(_train, tokenizer=tokenizer), "content binary").first()
    content = bytes(trained.content) if trained else b""
    name = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(name, content, _width(tokenizer))], "hash string, content binary, width int").write.parquet(f"{path}/dictionary")

    press = partial(_compress, tokenizer=tokenizer, dictionary=content)
    frames = settle(docs.mapInArrow(press, f"doc_id {kind}, n_tokens long, frame binary"))
    # The row's place keeps copies of one id apart, so that many of them fill several shards.
    placed = frames.withColumn("spot", F.monotonically_increasing_id()).repartitionByRange("doc_id", "spot")
    ordered = placed.sortWithinPartitions("doc_id", "spot").drop("spot").withColumn("shard", F.spark_partition_id())
    entry = f"struct<doc_id:{kind},offset:bigint,size:bigint,start:bigint,n_tokens:bigint>"
    shape = f"shard int, first_doc {kind}, last_doc {kind}, n_tokens long, dictionary string, documents array<{entry}>, frames binary"
    ordered.mapInArrow(partial(_bind, dictionary=name), shape).write.parquet(f"{path}/blocks")

    sizes = spark.read.parquet(f"{path}/blocks").groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("shard", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("begin")).write.parquet(f"{path}/shards")


def _dictionary(spark: SparkSession, path: str):
    """The folder's dictionary, checked against its hash."""
    found = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(found.content).hexdigest() != found.hash:
        raise ValueError(f"The dictionary of {path} is damaged")
    return found


def _decompress(batches: Iterable[pa.RecordBatch], dictionary: bytes, name: str, width: int, wanted: list | None) -> Iterator[pa.RecordBatch]:
    press = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    wanted = None if wanted is None else set(wanted)
    for batch in batches:
        for row in range(batch.num_rows):
            if batch.column("dictionary")[row].as_py() != name:
                raise ValueError("A block was written with another dictionary")
            index = batch.column("documents")[row].values
            if wanted is not None:
                index = index.filter(pa.array([doc in wanted for doc in index.field("doc_id").to_pylist()]))
            data = memoryview(batch.column("frames")[row].as_buffer())
            spans = zip(index.field("offset").to_pylist(), index.field("size").to_pylist(), strict=True)
            ids = [np.frombuffer(press.decompress(data[at : at + size]), f"<u{width}").astype("<u4").tobytes() for at, size in spans]
            starts = pa.array(index.field("start").to_numpy() + batch.column("begin")[row].as_py(), pa.int64())
            found = [index.field("doc_id"), starts, index.field("n_tokens"), pa.array(ids, pa.binary())]
            for k in range(0, len(ids), 500):
                yield pa.RecordBatch.from_arrays([column.slice(k, 500) for column in found], names=["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str, doc_ids: list | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of the documents in a folder of token files.

    ``ids`` are little-endian unsigned 32-bit integers, the closing id included; ``start`` is
    the number of ids of all documents before. With ``doc_ids``, a short list, only blocks that
    may hold these documents are read and only their frames are decompressed.
    """
    shared, found = _dictionary(spark, path), spark.read.parquet(f"{path}/blocks")
    if doc_ids is not None:
        near = F.lit(False)
        for doc in doc_ids:
            near = near | ((F.col("first_doc").isNull() | (F.col("first_doc") <= doc)) & (F.col("last_doc") >= doc))
        found = found.where(near)
    kind = found.schema["first_doc"].dataType.simpleString()
    found = found.join(F.broadcast(spark.read.parquet(f"{path}/shards")), "shard")  # one short row per writing task
    open_frames = partial(_decompress, dictionary=bytes(shared.content), name=shared.hash, width=shared.width, wanted=doc_ids)
    columns = found.select("begin", "dictionary", "documents", "frames")
    return columns.mapInArrow(open_frames, f"doc_id {kind}, start long, n_tokens long, ids binary")
