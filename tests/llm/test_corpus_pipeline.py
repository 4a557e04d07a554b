"""The corpus pipeline on made-up documents with repeated rows and missing ids."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture()
def folder(spark, tmp_path):
    def write(rows):
        spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write


def test_one_of_repeated_documents_stays_whole(spark, folder):
    pick = random.Random(8)
    texts = [" ".join(f"w{pick.randrange(9000)}" for _ in range(80)) for _ in range(6)]
    rows = [(i, text, "en", "a", len(text)) for i, text in enumerate(texts)]
    rows += [rows[0], rows[0], (None, texts[1], "en", "a", 1), (None, texts[1], None, None, None), (None, None, None, None, None), (7, "", "en", "b", 0)]
    root = folder(rows)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.settle(stage(spark, docs, root))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = [r.text for r in docs.collect()]
    assert set(kept) == {*texts, None, ""}
    packed = corpus_pipeline.pack(spark, docs, root).collect()
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed) == len(kept)


def test_an_empty_table_gives_no_sequences(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).isEmpty()
