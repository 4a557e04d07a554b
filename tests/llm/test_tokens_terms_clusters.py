"""Token files, vocabulary divergence and clustering against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadence.llm import centroids, divergence, jobs, token_files
from cadence.llm.tokens import END_ID, Encoder
from cadence.session import new_state_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Invented fragments: all kinds of white space, marks, digits and the name of a special token.
FRAGMENTS = [" ", "  ", "\n", "\r\n", "\t", " ", " ", "　", "\u0085", "a", "B", "don't", "'s", "12", "é", "日本", "🙂", "́", "<|endoftext|>", "<|end", "!", "\x00"]


@pytest.fixture(scope="module")
def plain() -> Tokenizer:
    return Tokenizer.from_file(TOKENIZER)


def test_ids_equal_the_tokenizers_on_random_texts(plain):
    pick, encoder = random.Random(4), Encoder(TOKENIZER)
    for _ in range(60):
        texts = ["".join(pick.choices(FRAGMENTS, k=pick.randrange(14))) for _ in range(100)]
        ids, at = encoder.encode(pa.array(texts))
        found = [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)]
        assert found == [[*plain.encode(text, add_special_tokens=False).ids, END_ID] for text in texts]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented texts of three languages and an unnamed one, with nulls and a repeated row."""
    pick = random.Random(6)
    out = []
    for i in range(240):
        words = [f"{'ABCdefgh'[pick.randrange(8)]}{'aéz'[pick.randrange(3)]}" for _ in range(pick.randrange(60))]
        out.append((i, " 1,".join(words), ["x", "y", None][i % 3], f"s{pick.randrange(4)}" if i % 11 else None))
    out += [(240, None, "x", "s9"), (241, "", "z", "s1"), (242, "only here", "z", "s2"), (243, "long words " * 9000, "y", "s0")]
    return [*out, out[5]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("count", F.lit("x"))


def test_token_files_keep_every_id_in_order(spark, plain, rows, docs):
    path = new_state_dir(spark, "token-files")
    table = docs.union(spark.createDataFrame([(None, "no id", None, None, "x")], docs.schema))
    token_files.write_token_files(table.repartition(5), path, TOKENIZER)
    expected, start = [], 0
    for doc, text in [(None, "no id"), *sorted((r[0], r[1]) for r in rows[:240]), *[(r[0], r[1]) for r in rows[240:244]]]:
        for _ in range(2 if doc == 5 else 1):
            ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, END_ID], "<u4")
            expected.append((start, doc, len(ids), ids.tobytes()))
            start += len(ids)
    got = token_files.read_token_files(spark, path).collect()
    assert sorted((r.start, r.doc_id, r.n_tokens, bytes(r.ids)) for r in got) == expected
    some = token_files.read_token_files(spark, path, doc_ids=[5, 243, 999]).collect()
    assert sorted(r.start for r in some) == [x[0] for x in expected if x[1] in (5, 243)]


def test_token_files_of_an_empty_table_are_empty(spark, docs):
    path = new_state_dir(spark, "token-files")
    token_files.write_token_files(docs.limit(0), path, TOKENIZER)
    assert token_files.read_token_files(spark, path).isEmpty()


def test_bands_hold_what_fewer_than_k_dominate():
    pick = np.random.default_rng(2)
    for size in (1, 40, 900):
        count, total, order = pick.integers(0, 9, size), pick.integers(0, 9, size), pick.permutation(size)
        above = ((count >= count[:, None]) & (total <= total[:, None]) & (order < order[:, None])).sum(axis=1)
        assert sorted(divergence.band(count, total, order, 3)) == np.flatnonzero(above < 3).tolist()


def plain_divergence(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, docs, groups, out = defaultdict(Counter), defaultdict(Counter), defaultdict(set), set()
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang].add(source)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, sources in groups.items():
        kept = [term for term, n in docs[lang].items() if n >= least]

        def shares(count, kept=kept):
            whole = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // whole for t in kept}

        own = {s: shares(counts[lang, s]) for s in sources}
        common = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(apart(own[s][t], own[o][t]) for t in kept), o) for o in sources - {s}]
            terms = [(-apart(own[s][t], common[t]), t) for t in kept if counts[lang, s][t] and own[s][t] > common[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -value, i) for i, (value, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("top", [1, 4])
def test_divergence_matches_plain_counts(rows, docs, top):
    got = [tuple(r) for r in divergence.source_divergence(docs, least_docs=10, top=top).collect()]
    assert len(set(got)) == len(got)
    assert set(got) == plain_divergence(rows, 10, top)


def plain_clusters(rows: list[tuple], clusters: int) -> list[tuple]:
    kept = [(i, [int(256 * x // 1) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and abs(x) < 9e9 for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    means, vectors = np.array([v for _, v in first[:clusters]]), np.array([v for _, v in kept])
    for again in range(6):
        far = ((vectors[:, None] - means) ** 2).sum(axis=2)
        cluster = far.argmin(axis=1)
        for k in set(cluster.tolist()) if again < 5 else ():
            means[k] = vectors[cluster == k].sum(axis=0) // (cluster == k).sum()
    return sorted(((i, int(c), int(f[c])) for (i, _), c, f in zip(kept, cluster, far, strict=True)), key=str)


@pytest.mark.parametrize("size", [3, 300])
def test_clusters_match_plain_distances(spark, size):
    pick = random.Random(size)
    vectors = [(i, [pick.gauss(i % 5, 0.4) for _ in range(64)]) for i in range(size)]
    odd = [(900, None), (901, [1.0]), (902, [None] * 64), (903, [float("nan")] * 64), (904, [float("inf")] * 64), (905, [0.0] * 64), (None, [2.0] * 64)]
    rows = [*vectors, *odd, vectors[1], (2, [-1.0] * 64)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x"))
    placed, found = centroids.cluster_vectors(table, clusters=40)
    assert sorted((tuple(r) for r in placed.collect()), key=str) == plain_clusters(rows, 40)
    assert found.count() == min(40, size + 4)


def test_clusters_of_no_vectors_and_of_too_large_ones(spark):
    table = spark.createDataFrame([(1, [1e12] * 64)], "vec_id long, embedding array<double>")
    assert centroids.cluster_vectors(table.limit(0))[0].isEmpty()
    with pytest.raises(SparkRuntimeException, match="too large"):
        centroids.cluster_vectors(table)


def test_jobs_digest_ids_and_clusters(spark, plain, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    got = {r.doc_id: r for r in jobs.token_file_digests(spark, odd).collect()}
    assert got.keys() == texts.keys()
    for doc in list(texts)[:200]:
        ids = np.array([*plain.encode(texts[doc] or "", add_special_tokens=False).ids, END_ID], "<u4")
        assert (got[doc].n_tokens, got[doc].ids_crc32) == (len(ids), zlib.crc32(ids.tobytes()))
    clustered = jobs.clustered_vectors(spark, odd).collect()
    assert {r.inertia for r in clustered} == {sum(r.distance for r in clustered)}
    assert len({(r.cluster, r.cluster_inertia, r.centroid_sha256) for r in clustered}) == len({r.cluster for r in clustered})
