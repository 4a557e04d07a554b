"""How the vocabulary of each source differs from that of its language and of other sources.

Terms are counted per source while texts are read, so only counts are shuffled. With smoothed
shares p and q of a term in two vocabularies, in units of 10^-9, the term's divergence is
(p - q)^2 / (p + q), rounded down; all arithmetic is on whole numbers.

The most characteristic terms of a source are found as a dominance skyband. A term cannot be
among the first k if k others are at least as frequent in the source, at most as frequent in
the language and earlier in UTF-8. Every task keeps only the terms that fewer than k others of
its own dominate, the bands that are left are merged, and few terms remain to be ranked.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.storage import settle
from cadence.llm.words import blocks
from cadence.operators.joins import sized_broadcast

#: Bytes that end a term, all of ASCII but its letters, become spaces; A-Z becomes a-z.
LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
#: Distinct terms that a task counts before it passes its counts on.
COUNTED = 400_000
#: Terms that a task holds besides the band while it looks for dominated ones.
HELD = 100_000
#: Terms of a language that one task compares between sources, at least.
COMPARED = 5_000
#: Share of a term that stands for all occurrences.
UNIT = 1_000_000_000


def _counted(counts: dict[tuple, Counter], docs: dict[tuple, Counter]) -> Iterator[pa.RecordBatch]:
    for (lang, source), found in counts.items():
        terms, times = pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(list(found.values()), pa.int64())
        within = pa.array([docs[lang, source][term] for term in found], pa.int64())
        for k in range(0, len(found), 10_000):
            part = [column.slice(k, 10_000) for column in (terms, times, within)]
            names = [pa.array([name] * len(part[0]), pa.string()) for name in (lang, source)]
            yield pa.RecordBatch.from_arrays([*names, *part], names=["lang", "source", "term", "count", "docs"])


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, per source."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for block in blocks(batches):
        keys = zip(block.column("lang").to_pylist(), block.column("source").to_pylist(), strict=True)
        for key, text in zip(keys, block.column("text").cast(pa.binary()).to_pylist(), strict=True):
            terms = text.translate(LETTERS).split()
            counts[key].update(terms)
            docs[key].update(set(terms))
        if sum(map(len, counts.values())) > COUNTED:
            yield from _counted(counts, docs)
            counts, docs = defaultdict(Counter), defaultdict(Counter)
    yield from _counted(counts, docs)


def band(count: np.ndarray, total: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Indices of the items that fewer than ``k`` others dominate: with a count at least as high,
    a total at most as high and an earlier place in ``order``."""
    kept = np.zeros(0, np.int64)
    queue = np.lexsort((order, total, -count))  # nothing is dominated by what follows it
    for begin in range(0, len(queue), 256):
        part = queue[begin : begin + 256]
        above = ((total[kept] <= total[part, None]) & (order[kept] < order[part, None])).sum(axis=1)
        part, above = part[above < k], above[above < k]
        within = (total[part] <= total[part, None]) & (order[part] < order[part, None])
        kept = np.concatenate([kept, part[above + np.tril(within, -1).sum(axis=1) < k]])
    return kept


def _undominated(rows: pa.Table, k: int) -> pa.Table:
    """The band of each source."""
    rows = rows.combine_chunks()
    order = pc.rank(rows.column("term"), "ascending", tiebreaker="dense").to_numpy()
    group = rows.column("number").to_numpy()
    count, total = rows.column("count").to_numpy(), rows.column("total").to_numpy()
    by_group = np.argsort(group, kind="stable")
    parts = np.split(by_group, np.flatnonzero(np.diff(group[by_group])) + 1)
    kept = [part[band(count[part], total[part], order[part], k)] for part in parts if len(part)]
    return rows.take(pa.array(np.concatenate(kept))) if kept else rows


def _keep_band(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    held, band_rows = [], 0
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) > HELD + band_rows:
            held = _undominated(pa.Table.from_batches(held), k).to_batches()
            band_rows = sum(b.num_rows for b in held)
    if held:
        yield from _undominated(pa.Table.from_batches(held), k).to_batches(max_chunksize=10_000)


def _compare_sources(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Divergence of each two sources of one language, summed over the terms given."""
    sources = sources.sort_by("at")
    absent, numbers = sources.column("absent").to_numpy(), sources.column("own").to_numpy()
    row = terms.column("term").combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.argsort(row, kind="stable")
    row, place, share = row[order], terms.column("place").to_numpy()[order], terms.column("p").to_numpy()[order]
    n, count = len(absent), int(row[-1]) + 1 if len(row) else 0
    total, step = np.zeros((n, n), np.int64), max(1, 2_000_000 // n**2)
    for begin in range(0, count, step):
        at = slice(*np.searchsorted(row, [begin, begin + step]))
        p = np.tile(absent, (min(step, count - begin), 1))
        p[row[at] - begin, place[at]] = share[at]
        total += ((p[:, :, None] - p[:, None]) ** 2 // (p[:, :, None] + p[:, None])).sum(axis=0)
    i, j = np.nonzero(~np.eye(n, dtype=bool))
    return pa.table({"number": numbers[i], "other": numbers[j], "value": total[i, j]})


def _share(count: Column, of: Column, terms: Column) -> Column:
    """Smoothed share of a term, in units of 10^-9, exact for counts of any size."""
    whole = lambda c: c.cast("decimal(20,0)")
    return F.call_function("div", whole(count + 2) * F.lit(UNIT).cast("decimal(10,0)"), whole(of + 2 * terms)) + 1


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language in ``docs``
    (``text, lang, source``).

    Terms are runs of ASCII letters (A-Z taken as a-z) and other non-ASCII characters. A
    language keeps those in at least ``least_docs`` of its documents. Part ``pair`` ranks all
    other sources of the language by their divergence from this one, summed over the kept
    terms, the most different first. Part ``term`` lists the ``top`` terms that are more
    frequent here than in the language, by their divergence. Ties go to the item that is
    earlier in UTF-8.

    Null texts, languages and sources are read as empty. Repeated rows count as often as they
    occur, a source without kept terms still has its pairs, and an empty table gives no rows.
    Other columns are ignored.
    """
    names = ["lang", "source"]
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", *names)])
    found = docs.mapInArrow(_count_terms, "lang string, source string, term string, count long, docs long")
    found = found.groupBy(*names, "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    terms = found.groupBy("lang", "term").agg(
        F.sum("count").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("uses")
    )
    terms = settle(terms.where(F.col("docs") >= least_docs).drop("docs"))  # one use per source at most
    uses = terms.select("lang", "term", "total", F.inline("uses"))

    # Sources with the sums that shares refer to; ``place`` numbers those of one language.
    langs = terms.groupBy("lang").agg(F.sum("total").alias("lang_sum"), F.count("*").alias("kept"))
    sources = docs.select(*names).distinct().join(uses.groupBy(*names).agg(F.sum("count").alias("own_sum")), names, "left")
    sources = sources.join(langs, "lang", "left").fillna(0, ["own_sum", "lang_sum", "kept"])
    sources = sources.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    blocks_of = F.greatest(F.lit(1), F.ceil(F.col("kept") / F.greatest(F.lit(COMPARED), 10 * F.count("*").over(Window.partitionBy("lang")))))
    sources = settle(sources.withColumn("blocks", blocks_of).withColumn("number", F.monotonically_increasing_id()))

    rated = uses.join(sized_broadcast(sources), names)
    rated = rated.withColumn("p", _share(F.col("count"), F.col("own_sum"), F.col("kept")))
    rated = rated.withColumn("q", _share(F.col("total"), F.col("lang_sum"), F.col("kept")))

    keep = partial(_keep_band, k=top)
    shape = "number long, term string, count long, total long, p long, q long"
    candidates = rated.where("p > q").select("number", "term", "count", "total", "p", "q").mapInArrow(keep, shape)
    candidates = candidates.repartition("number").mapInArrow(keep, shape)
    marked = candidates.select("number", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))

    # Each block of a language's terms meets all its sources.
    block = F.pmod(F.xxhash64("term"), "blocks")
    left = rated.select("lang", block.alias("block"), "term", "place", "p")
    absent = _share(F.lit(0).cast("long"), F.col("own_sum"), F.greatest("kept", F.lit(1)))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("of_block")
    right = sources.select(F.col("lang").alias("of_lang"), every, F.col("number").alias("own"), F.col("place").alias("at"), absent.alias("absent"))
    parts = left.groupBy("lang", "block").cogroup(right.groupBy("of_lang", "of_block"))
    apart = parts.applyInArrow(_compare_sources, "number long, other long, value long").groupBy("number", "other").agg(F.sum("value").alias("value"))
    other = sources.select(F.col("number").alias("other"), F.col("source").alias("item"))
    apart = apart.join(sized_broadcast(other), "other").select("number", F.lit("pair").alias("part"), "item", "value")

    ranked = apart.unionByName(marked).join(sized_broadcast(sources.select("number", *names)), "number")
    turn = F.row_number().over(Window.partitionBy("number", "part").orderBy(F.desc("value"), "item"))
    ranked = ranked.withColumn("rank", turn).where((F.col("part") == "pair") | (F.col("rank") <= top))
    return ranked.select(*names, "part", "item", "value", "rank")
