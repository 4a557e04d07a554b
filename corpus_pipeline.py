"""A training corpus from raw documents, in five stages.

Documents of low quality go; of near copies one stays; passages that documents share are cut
out; small sources are repeated up to a limit; and what is left is packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import jobs, mixing, near_dedup, packing, quality, repeats
from cadence.llm.storage import settle
from cadence.operators.joins import sized_broadcast


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.keep_good(docs, labels, host=F.col("source"), path=F.col("lang"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates. Rows are told apart by numbers of their
    own, so one also stays of rows that share an id or have none."""
    numbered = settle(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")))
    texts = numbered.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text"))
    copies = settle(near_dedup.near_duplicates(texts).where("not kept").select(F.col("doc_id").alias("number")))
    return numbered.join(sized_broadcast(copies), "number", "left_anti").select("row.*")


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words that occur elsewhere; a document stays even if no word is left."""
    cut = repeats.remove_repeats(docs, length=50)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat the documents of small sources, twice at most; every document stays. The order of
    the mix is left out, since packing goes by length."""
    return mixing.mix_sources(docs, max_repeats=2.0).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens, one row per piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return jobs.pieces_of(packing.pack_documents(docs, tokenizer))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_copies),
    ("shared passages", cut_shared_passages),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each to the written result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
