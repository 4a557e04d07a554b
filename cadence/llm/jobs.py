"""Jobs over a folder of tables; each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm import centroids, chat, divergence, language, licences, mixing, near_dedup, nearest, packing, quality, repeats, token_files, vector_links
from cadence.session import new_state_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words left of each document once passages of 35 words that occur elsewhere are cut,
    as a digest: ``doc_id, n_words, n_removed, kept_sha256`` (kept words, one space apart)."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    kept = F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " ")
    return repeats.remove_repeats(docs, length=35).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.trim(kept), 256).alias("kept_sha256")
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 % alike:
    ``doc_id, n_shingles, component_id, kept``."""
    return near_dedup.near_duplicates(_table(spark, root, "documents"), width=2, percent=80)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens:
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pieces_of(packing.pack_documents(_table(spark, root, "documents"), tokenizer))


def pieces_of(sequences: DataFrame) -> DataFrame:
    """One row per piece of packed sequences, its ids as a checksum."""
    ids = F.expr("substring(ids, int(4 * p.offset + 1), int(4 * p.length))")
    return sequences.withColumn("p", F.explode("pieces")).select(
        "p.doc_id", "p.piece", "p.start", "p.length", F.crc32(ids).alias("ids_crc32"), "sequence_id", "p.offset"
    )


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """All documents in a mix that passes small sources twice at most: one row per document
    and pass, ``doc_id, source, epoch, place``."""
    mixed = mixing.mix_sources(_table(spark, root, "documents"), max_repeats=2.0)
    return mixed.select("doc_id", "source", "epoch", "place")


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document by its text and its site: a source is the host, and its
    section in one language the path."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    return quality.judge(docs, labels, host=F.col("source"), path=F.col("lang"))


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among vectors of one label, by a cosine of 0.93 or more:
    ``vec_id, n_links, component_id, kept``."""
    return vector_links.link_vectors(_table(spark, root, "embeddings"), cosine=0.93)


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors found for every vector whose id is divisible by 100."""
    vectors = _table(spark, root, "embeddings")
    return nearest.nearest_vectors(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def formatted_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation with its roles repaired, as one text."""
    return chat.format_chats(_table(spark, root, "conversations"))


def identified_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them: ``doc_id, held_out,
    lang_pred, score``."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = language.identify_languages(docs, ~held_out, path)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents, with their place and how fully they match."""
    return licences.find_licences(_table(spark, root, "documents"))


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents, written to files and read back: ``doc_id, start, n_tokens,
    ids_crc32``."""
    tokenizer, path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), new_state_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, root, "documents"), path, tokenizer)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def divergent_sources(spark: SparkSession, root: str) -> DataFrame:
    """How each source's vocabulary differs from other sources and from its language: ``lang,
    source, part, item, value, rank``."""
    return divergence.source_divergence(_table(spark, root, "documents"), least_docs=10, top=10)


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's cluster among 40, with the inertia of the cluster and of all: ``vec_id,
    cluster, distance, cluster_inertia, inertia, centroid_sha256``."""
    placed, found = centroids.cluster_vectors(_table(spark, root, "embeddings"), clusters=40, rounds=5)
    inertia = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256")
    per_cluster = inertia.join(found.select("cluster", digest), "cluster")
    return placed.join(F.broadcast(per_cluster), "cluster").select(  # one row per cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
