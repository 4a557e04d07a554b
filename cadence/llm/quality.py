"""Judge documents by their own text and by the site they come from.

A logistic classifier of a few text statistics gives each document's evidence. Sites are
judged by the evidence of all their documents: the rate of good ones per host is drawn
towards the global rate, and the rate per path towards its host's, the more so the fewer
documents there are. How strongly is read off the spread between sites (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.storage import settle
from cadence.llm.words import Words, blocks
from cadence.operators.joins import sized_broadcast

#: Labelled documents the classifier is fitted on, at most; which ones is decided by a hash of the id.
FITTED_ROWS = 20_000
STATISTICS = [
    "log_words", "word_length", "same_as_before", "distinct", "without_letters", "lines", "commonest",
    "symbols", "digits", "capitals",
]

_codes = np.arange(256)
_digit = (_codes >= 48) & (_codes <= 57)
_capital = (_codes >= 65) & (_codes <= 90)
_letter = _capital | ((_codes >= 97) & (_codes <= 122)) | (_codes >= 128)
_symbol = ~(_digit | _letter | np.isin(_codes, [*b" \t\n\r\v\f.,;:!?'\"-()"]))


def _per_text(marked: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many bytes or words are marked between each two edges."""
    return np.diff(np.concatenate([[0], np.cumsum(marked)])[edges])


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text, from all of its words; zeros where there are none."""
    words = Words(texts)
    data, hashes, row, n = words.data, words.hashes(), words.row_of(), words.counts()
    if not len(row):
        return np.zeros((len(texts), len(STATISTICS)))
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1]))
    order = np.lexsort((hashes, row))
    opens = np.append(True, (np.diff(hashes[order]) != 0) | (np.diff(row[order]) != 0))
    most = np.zeros(len(n), np.int64)
    np.maximum.at(most, row[order][opens], np.diff(np.append(np.flatnonzero(opens), len(row))))
    spelled = np.concatenate([[0], np.cumsum(_letter[data] | _digit[data])])
    per_word = [
        np.bincount(row, words.ends - words.starts, minlength=len(n)),
        _per_text(again, words.first),
        np.bincount(row[order][opens], minlength=len(n)),
        _per_text(spelled[words.ends] == spelled[words.starts], words.first),
        _per_text(data == ord("\n"), words.at),
        most,
    ]
    per_byte = [_per_text(kind[data], words.at) for kind in (_symbol, _digit, _capital)]
    shares = [x / np.maximum(n, 1) for x in per_word] + [x / np.maximum(np.diff(words.at), 1) for x in per_byte]
    return np.column_stack([np.log1p(n), *shares]) * (n > 0)[:, None]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        values = text_statistics(block.column("text")).astype(float)
        ends = np.arange(block.num_rows + 1, dtype=np.int32) * values.shape[1]
        columns = {c: block.column(c) for c in ("doc_id", "host", "path")}
        yield pa.RecordBatch.from_pydict(columns | {"statistics": pa.ListArray.from_arrays(ends, values.ravel())})


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge logistic regression, by Newton's method; the columns
    are standardised for the fit."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    w, penalty = np.zeros(z.shape[1]), ridge * np.eye(z.shape[1])
    penalty[-1, -1] = 1e-6
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z.T * (p * (1 - p))) @ z + penalty, z.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w[:-1] / scale, float(w[-1] - (w[:-1] / scale) @ mean)


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, towards: str) -> float:
    """Documents that a prior is worth: few if sites differ more than chance explains."""
    rate = F.col("good") / F.col("n")
    own = F.col(towards) * (1 - F.col(towards))
    chance, spread, n = groups.agg(F.sum(own), F.sum(F.col("n") * (rate - F.col(towards)) ** 2 - own), F.sum("n")).first()
    if not n or not chance:
        return 1.0
    within = groups.agg(F.sum(F.col("n") * own)).first()[0] / n
    return float(min(max(within / max(spread / n, 1e-9) - 1, 1.0), 1e6))


def site_posteriors(scored: DataFrame) -> tuple[DataFrame, float]:
    """``host, path, rate`` from rows ``host, path, p_good``, and the global rate."""
    paths = settle(scored.groupBy("host", "path").agg(F.sum("p_good").alias("good"), F.count("*").alias("n")))
    good, n = paths.agg(F.sum("good"), F.sum("n")).first()
    rate = good / n if n else 0.5
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n")).withColumn("prior", F.lit(rate))
    k = _strength(hosts, "prior")
    hosts = hosts.select(F.col("host").alias("of"), ((F.col("good") + k * F.lit(rate)) / (F.col("n") + k)).alias("prior"))
    paths = settle(paths.join(hosts, F.col("host").eqNullSafe(F.col("of"))).drop("of"))
    k = _strength(paths, "prior")
    return paths.select("host", "path", ((F.col("good") + k * F.col("prior")) / (F.col("n") + k)).alias("rate")), rate


def judge(docs: DataFrame, labels: DataFrame, host: Column, path: Column, threshold: float = 0.5) -> DataFrame:
    """``doc_id, host, path, p_text, p_good, kept`` for every row of ``docs`` (``doc_id, text``).

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). ``p_text`` is the classifier's
    probability, ``p_good`` the one that also knows the site; a row is kept if that reaches
    ``threshold``. Null hosts and paths are sites of their own. Null and empty texts have no
    statistics and are judged like any other text. If there are no labels of both kinds,
    every text has the same evidence and all are kept.
    """
    texts = docs.select("doc_id", "text", host.cast("string").alias("host"), path.cast("string").alias("path"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    measured = settle(texts.mapInArrow(_measure, f"doc_id {kind}, host string, path string, statistics array<double>"))
    known = measured.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    # A threshold on the hash leaves few more rows than needed, so little is sorted and sent.
    place, count = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)), max(known.count(), 1)
    chosen = known.where(place <= 1_200_000 * FITTED_ROWS // count).orderBy(place, "doc_id").limit(FITTED_ROWS)
    rows = settle(chosen.select("statistics", "quality")).collect()
    y = np.array([r.quality for r in rows], float)
    if len(set(y)) == 2:
        weights, intercept = fit_logistic(np.array([r.statistics for r in rows]), y)
    else:
        weights, intercept = np.zeros(len(STATISTICS)), 3.0
    logit = sum((F.col("statistics")[k] * float(w) for k, w in enumerate(weights)), F.lit(intercept))
    scored = measured.select("doc_id", "host", "path", (1 / (1 + F.exp(-logit))).alias("p_text"))
    rates, overall = site_posteriors(scored.withColumnRenamed("p_text", "p_good"))
    rates = rates.select(F.col("host").alias("of_host"), F.col("path").alias("of_path"), "rate")
    same_site = F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path"))
    known = scored.join(sized_broadcast(rates), same_site, "left")
    good = _logit(F.col("p_text")) + _logit(F.col("rate")) - _logit(F.lit(float(overall)))
    known = known.withColumn("p_good", 1 / (1 + F.exp(-good)))
    return known.select("doc_id", "host", "path", "p_text", "p_good", (F.col("p_good") >= threshold).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, host: Column, path: Column, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that :func:`judge` rejects. Rows without id stay."""
    rejected = settle(judge(docs, labels, host, path, threshold).where("not kept and doc_id is not null").select("doc_id").distinct())
    return docs.join(sized_broadcast(rejected), "doc_id", "left_anti").select(docs.columns)
