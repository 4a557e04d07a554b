"""Text operators against plain Python versions, on made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from math import log

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cadence.llm import language, licences, mixing, near_dedup, packing, quality, repeats
from cadence.llm.words import span_hasher

SCHEMA = "doc_id long, text string, lang string, source string, row_key string, tokens int"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented texts: random words, shared passages, near copies, nulls and empty ones."""
    pick = random.Random(3)
    made = lambda n: [f"w{pick.randrange(5000)}" for _ in range(n)]
    shared, base = made(60), made(90)
    texts = [" ".join(made(30) + shared[k % 3 :] + made(20)) for k in range(8)]
    for _ in range(12):
        copy = list(base)
        copy[pick.randrange(90)] = "changed"
        texts.append("\n".join(copy))
    texts += ["\u00a0\u00a0a <|endoftext|>  b", "same " * 200, "same " * 200, "one", "ONE", "", " \t\n", None, None, "été " * 3, " ".join(made(3000))]
    out = [(i, t, "en", f"s{i % 3}" if i % 7 else None, "x", 1) for i, t in enumerate(texts)]
    return [*out, out[0], (None, texts[1], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_repeated_passages_match_plain_counts(rows, docs):
    length, times = 20, Counter()
    for row in rows:
        w = words(row[1])
        times.update(tuple(w[i : i + length]) for i in range(len(w) - length + 1))
    expected = []
    for row in rows:
        w, gone = words(row[1]), set()
        for i in range(len(w) - length + 1):
            if times[tuple(w[i : i + length])] > 1:
                gone.update(range(i, i + length))
        expected.append((row[0], len(w), len(gone), [x for i, x in enumerate(w) if i not in gone], row[1] is None))
    got = repeats.remove_repeats(docs, length)
    assert got.columns == ["doc_id", "text", "lang", "source", "tokens", "n_words", "n_removed"]
    found = [(r.doc_id, r.n_words, r.n_removed, words(r.text), r.text is None) for r in got.collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_memory_does_not_follow_the_size_of_a_batch():
    texts = pa.array([f"word{i} " * 2_000 for i in range(400)])
    batch = pa.RecordBatch.from_pydict({"row_key": pa.array(range(400)), "text": texts})
    tracemalloc.start()
    try:
        for _ in repeats._anchors(iter([batch]), length=50):
            pass
        assert tracemalloc.get_traced_memory()[1] < 50_000_000
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("length", [1, 2, 5, 35, 50])
def test_covers_meet_for_every_pair_of_positions(length):
    period, cover, size = repeats.cover_for(length)
    assert size >= 1
    for i in range(period):
        for j in range(period):
            assert any((i + k) % period in cover and (j + k) % period in cover for k in range(length - size + 1))


def test_near_duplicates_match_all_pairs(rows, docs):
    sets = {}
    for i, text, *_ in rows:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 2]) for k in range(len(w) - 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_dedup.near_duplicates(docs, width=2).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group.get(r.doc_id))
        assert r.kept == (r.doc_id is None or group[r.doc_id] == r.doc_id)


def test_packing_keeps_every_token(rows, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    expected = Counter((r[0], tuple(plain.encode(r[1] or "", add_special_tokens=False).ids) + (2,)) for r in rows)
    parts = defaultdict(list)
    for sequence in packing.pack_documents(docs, path, room=256).collect():
        ids = memoryview(bytes(sequence.ids)).cast("I")
        assert len(ids) == sequence.used <= 256
        end = 0
        for p in sequence.pieces:
            assert p.offset == end
            end += p.length
            parts[p.doc_id].append((p.start, tuple(ids[p.offset : end])))
        assert end == sequence.used
    for doc, ids in expected:
        whole = [x for _, part in sorted(parts[doc]) for x in part]
        assert len(whole) == expected[doc, ids] * len(ids) and set(whole) == set(ids)
        if expected[doc, ids] == 1:
            assert tuple(whole) == ids


def test_mixing_keeps_all_rows_and_limits_passes(rows, docs):
    got = mixing.mix_sources(docs, max_repeats=2.0)
    assert got.columns == [*docs.columns, "epoch", "place"]
    passes = Counter((r.doc_id, r.epoch) for r in got.collect())
    assert sum(n for (_, epoch), n in passes.items() if epoch == 0) == len(rows)
    assert max(epoch for _, epoch in passes) <= 1


def test_mixing_keeps_short_texts_beside_a_very_long_one(spark):
    table = spark.createDataFrame([(0, "w " * 3_000_000, "a"), *[(i, "short note", "a") for i in range(1, 41)]], "doc_id long, text string, mix_order string")
    assert mixing.mix_sources(table, source="mix_order").select("doc_id").distinct().count() == 41


def test_mixing_splits_copies_at_the_end_of_a_budget(spark):
    table = spark.createDataFrame([(1, "a b c d", "a")] * 2000, "doc_id long, text string, source string")
    assert 800 < mixing.mix_sources(table, budget=4000).count() < 1200


def test_mixing_meets_a_budget_per_source(spark):
    sizes = {"a": 900, "b": 90, "c": 10}
    table = spark.createDataFrame([(i, "w " * 10, s) for s, n in sizes.items() for i in range(n)], "doc_id long, text string, source string")
    got = mixing.mix_sources(table, min_entropy=1.0, max_repeats=1.0, budget=3000).groupBy("source").count().collect()
    shares = {r["source"]: r["count"] / 300 for r in got}
    assert abs(sum(shares.values()) - 1) < 0.02
    assert abs(sum(-x * log(x) for x in shares.values()) - 1.0) < 0.03


def test_quality_finds_repetitive_texts_and_shrinks_small_sites(spark):
    pick = random.Random(5)
    good = [(i, " ".join(f"w{pick.randrange(900)}" for _ in range(80)), "a", "en") for i in range(60)]
    bad = [(100 + i, "spam " * 80, "b" if i else "c", None) for i in range(60)]
    table = spark.createDataFrame([*good, *bad, (300, None, None, None), (301, "", "a", "en")], "doc_id long, text string, host string, path string")
    labels = table.where("doc_id < 300 and doc_id % 2 = 0").select("doc_id", (F.col("doc_id") < 100).cast("int").alias("quality"))
    got = {r.doc_id: r for r in quality.judge(table, labels, F.col("host"), F.col("path")).collect()}
    assert len(got) == 122
    assert all(got[i].kept == (i < 100) for i in [*range(60), *range(100, 160)])
    unlabelled = quality.judge(table, labels.limit(0), F.col("host"), F.col("path"))
    assert unlabelled.where("not kept").isEmpty()
    assert quality.keep_good(table, labels, F.col("host"), F.col("path")).columns == table.columns


def test_sites_with_null_parts_are_told_apart(spark):
    table = spark.createDataFrame([(1, "a text", "en", None), (2, "a text", None, "en"), (2, "a text", None, "en")], "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(9, 1)], "doc_id long, quality int")
    got = quality.judge(table, labels, F.col("host"), F.col("path")).collect()
    assert sorted((r.doc_id, r.host) for r in got if r.doc_id == 1) == [(1, "en")]
    assert len(got) == 3


def test_languages_are_told_apart_on_held_out_texts(spark):
    """Two invented languages that differ in their syllables."""
    pick = random.Random(9)
    speak = lambda syllables: " ".join("".join(pick.choices(syllables, k=3)) for _ in range(30))
    kinds = {"xa": ["the", "ing", "and", "wh"], "xb": ["ich", "ung", "der", "sch"]}
    rows = [(i, speak(kinds[k]), k) for i, k in enumerate(["xa", "xb"] * 40)]
    table = spark.createDataFrame([*rows, (900, None, "xa"), (901, "12 34 !", None), (902, "z" * 5000, None)], "doc_id long, text string, lang string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    got = {r.doc_id: r for r in language.identify_languages(table, F.col("doc_id") < 40, path).collect()}
    assert all(got[i].lang_pred == k for i, _, k in rows)
    assert [got[i].lang_pred for i in (900, 901)] == ["und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_all_segmentations_are_summed():
    """Against every way to cut a word, with made-up probabilities."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    pieces, lengths = language.vocabulary(path)
    chances = np.vstack([np.random.default_rng(3).random((len(pieces), 2)) / 50, np.zeros(2)])
    for word in ["a", "internationalisation", "überraschungseierverpackung", "日本語" * 9, "-" * 90]:
        data = np.frombuffer(word.encode(), np.uint8)
        hashes, total = span_hasher(data), [np.ones(2)]
        for stop in range(1, len(data) + 1):
            ways = [(k, language._numbers(hashes(np.array([k]), np.array([stop])), pieces)[0]) for k in range(stop)]
            total.append(sum(total[k] * chances[piece] for k, piece in ways))
        begin, end = np.array([0]), np.array([len(data)])
        assert np.allclose(language.long_likelihood(hashes, 0, len(data), pieces, lengths, chances), np.log(total[-1]))
        assert np.allclose(language.Lattice(hashes, begin, end, pieces, lengths).likelihoods(chances)[0], np.log(total[-1]))


def found_licences(spark, texts, **options):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = licences.find_licences(rows, **options).collect()
    assert all(texts[r.doc_id][r.start :].startswith(r.notice) for r in got)
    return sorted((r.doc_id, r.licence) for r in got)


def test_licence_notices_with_changed_words_are_found(spark):
    texts = [
        "Intro. Licensed under the Apache License, Version 2.0. More.", "é\nreleased under MIT License!", "all rights reserved\nAll rights reserved.", "under the sea", None, "",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "Licensed under the GNU Lesser General Public License, version 3", "Licensed under the GNU General Public License, version 2", "licensed under the GNU Affero General Public License version 3", "Licensed under CC BY-NC-SA 4.0",
        "Released under the well-known MIT License", "the rights of all are reserved under the general licence",
    ]
    expected = [(0, "Apache-2.0"), (1, "MIT"), (2, "all-rights-reserved"), (2, "all-rights-reserved"), (6, "GPL-3.0"), (7, "LGPL-3.0"), (8, "GPL-2.0"), (9, "AGPL-3.0"), (10, "CC-BY-NC-SA-4.0")]
    assert found_licences(spark, texts) == expected
    assert (11, "MIT") in found_licences(spark, texts, least=0.7)


def test_whole_licence_texts_are_told_apart(spark):
    whole = [(name, text) for name, text in licences.public_licences() if len(text) > 500]
    assert len(whole) >= 12
    pick, texts = random.Random(2), []
    for _, text in whole:
        changed = [w if pick.random() > 0.03 else "other" for w in text.split(" ")]
        texts.append("Some words before. " + " ".join(changed) + " And after.")
    assert found_licences(spark, texts) == [(i, name) for i, (name, _) in enumerate(whole)]


def test_empty_tables_give_empty_results(spark, docs):
    none, tokenizers = docs.limit(0), os.environ["TOKENIZER_DIR"]
    results = [
        repeats.remove_repeats(none), near_dedup.near_duplicates(none), mixing.mix_sources(none), licences.find_licences(none),
        packing.pack_documents(none, os.path.join(tokenizers, "byte_bpe_50k.json")),
        language.identify_languages(none, F.lit(True), os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")),
        quality.judge(none, none.select("doc_id", F.lit(1).alias("quality")), F.col("source"), F.col("lang")),
    ]
    assert all(r.isEmpty() for r in results)
