"""Language of whole texts by unigram pieces, summed over all segmentations.

Each language has its own probabilities of the pieces of one fixed public vocabulary. A word
can be cut into pieces in many ways; a forward pass adds up all of them, so a score does not
hang on one tokenisation. The probabilities are fitted by expectation maximisation, with a
backward pass too. Texts are scored as the words they hold, and each distinct word once.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.storage import settle
from cadence.llm.words import LOWER, Slots, Words, blocks, hash_spans, span_hasher
from cadence.operators.joins import sized_broadcast

#: Texts per language that are learned from, at most, and passes over them.
LEARNED_TEXTS, PASSES = 400, 4
#: Words of up to PART bytes are scored together, longer ones alone. Learning takes these in parts.
PART = 24
REMEMBERED = 1_000_000


@cache
def vocabulary(path: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the pieces in a file of base64 pieces and ranks, one per line, and the
    lengths in bytes that pieces have."""
    with open(path, "rb") as lines:
        pieces = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    return np.unique(hash_spans(np.frombuffer(b"".join(pieces), np.uint8), ends - sizes, ends)), np.unique(sizes)


def _numbers(keys: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Numbers of the pieces with these hashes; one more than the last where there is none."""
    found = np.minimum(np.searchsorted(pieces, keys), len(pieces) - 1)
    return np.where(pieces[found] == keys, found, len(pieces))


def parts_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of all words, those over PART bytes in several parts."""
    n = -(-(words.ends - words.starts) // PART)
    k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    begin = np.repeat(words.starts, n) + PART * k
    return begin, np.minimum(begin + PART, np.repeat(words.ends, n))


class Lattice:
    """The pieces at all places of some parts, longest parts first."""

    def __init__(self, hashes: Callable, begin: np.ndarray, end: np.ndarray, pieces: np.ndarray, lengths: np.ndarray):
        self.order = np.argsort(begin - end, kind="stable")
        begin, self.size = begin[self.order], (end - begin)[self.order]
        #: For each end of a piece and length: the pieces that end there in the parts that reach so far.
        self.steps: list[tuple[int, int, np.ndarray]] = []
        for stop in range(1, int(self.size.max(initial=0)) + 1):
            at = begin[: np.searchsorted(-self.size, -stop, "right")] + stop
            for length in lengths[lengths <= stop].tolist():
                self.steps.append((stop, length, _numbers(hashes(at - length, at), pieces)))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Probability of each beginning of each part, by language; ``chances`` ends with a zero row."""
        reached = np.zeros((int(self.size.max(initial=0)) + 1, len(self.size), chances.shape[1]))
        reached[0] = 1
        for stop, length, piece in self.steps:
            reached[stop, : len(piece)] += reached[stop - length, : len(piece)] * chances[piece]
        return reached

    def likelihoods(self, chances: np.ndarray) -> np.ndarray:
        """Log probability of each part, in the order given."""
        out = np.empty((len(self.size), chances.shape[1]))
        out[self.order] = np.log(self.forward(chances)[self.size, np.arange(len(self.size))])
        return out

    def expected(self, chances: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in one language, parts counting ``times``."""
        reached = self.forward(chances)[:, :, 0]
        rest = np.zeros_like(reached)
        rows = np.arange(len(self.size))
        rest[self.size, rows] = times[self.order] / reached[self.size, rows]
        counts = np.zeros(len(chances))
        for stop, length, piece in reversed(self.steps):
            onward = chances[piece, 0] * rest[stop, : len(piece)]
            rest[stop - length, : len(piece)] += onward
            counts += np.bincount(piece, onward * reached[stop - length, : len(piece)], minlength=len(chances))
        return counts


def long_likelihood(hashes: Callable, begin: int, end: int, pieces: np.ndarray, lengths: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Log probability of one long word by language, summed over all its segmentations. Only the
    last places that a piece can span are kept, scaled up again and again."""
    span, scale = int(lengths.max()), np.zeros(chances.shape[1])
    reached = np.zeros((span, chances.shape[1]))
    reached[-1] = 1
    for first in range(begin, end, PART):
        stops = np.arange(first + 1, min(first + PART, end) + 1)[:, None]
        starts = stops - lengths
        found = np.where(starts >= begin, _numbers(hashes(np.maximum(starts, begin), stops), pieces), len(pieces))
        reached = np.vstack([reached, np.zeros((len(stops), chances.shape[1]))])
        for i, piece in enumerate(found):
            reached[span + i] = (reached[span + i - lengths] * chances[piece]).sum(axis=0)
        reached = reached[-span:]
        most = reached.max(axis=0)
        reached, scale = reached / most, scale + np.log(most)
    return scale + np.log(reached[-1])


def fit_pieces(texts: pa.Array, path: str) -> np.ndarray:
    """Probabilities of the vocabulary's pieces in texts of one language."""
    (pieces, lengths), words = vocabulary(path), Words(texts, LOWER)
    begin, end = parts_of(words)
    hashes = span_hasher(words.data)
    _, first, times = np.unique(hashes(begin, end), return_index=True, return_counts=True)
    lattice = Lattice(hashes, begin[first], end[first], pieces, lengths)
    chances = np.full((len(pieces) + 1, 1), 1 / len(pieces))
    for _ in range(PASSES):
        chances[-1] = 0
        counts = lattice.expected(chances, times)[:-1] + 0.01
        chances[:-1, 0] = counts / counts.sum()
    return chances[:-1, 0]


def _fit(frame: pd.DataFrame, path: str) -> pd.DataFrame:
    chances = fit_pieces(pa.array(frame["text"], pa.string()), path)
    return pd.DataFrame({"lang": [frame["lang"].iloc[0]], "chances": [chances.tobytes()]})


def _identify(batches: Iterator[pa.RecordBatch], path: str, languages: list[str], model: np.ndarray) -> Iterator[pa.RecordBatch]:
    (pieces, lengths), met, known = vocabulary(path), Slots(), np.zeros((0, len(languages)))
    for block in blocks(batches):
        words = Words(block.column("text"), LOWER)
        begin, end, row = words.starts, words.ends, words.row_of()
        hashes = span_hasher(words.data)
        keys, first, unit = np.unique(hashes(begin, end), return_index=True, return_inverse=True)
        if len(known) > REMEMBERED:
            met, known = Slots(), known[:0]
        numbers, new = met.number(keys)
        for k in range(0, len(new), 20_000):
            at = first[new[k : k + 20_000]]
            short, scored = end[at] - begin[at] <= PART, np.empty((len(at), len(languages)))
            scored[short] = Lattice(hashes, begin[at[short]], end[at[short]], pieces, lengths).likelihoods(model)
            for i in np.flatnonzero(~short):
                scored[i] = long_likelihood(hashes, begin[at[i]], end[at[i]], pieces, lengths, model)
            known = np.concatenate([known, scored])
        scores = known[numbers][unit]
        total = np.column_stack([np.bincount(row, scores[:, k], minlength=block.num_rows) for k in range(len(languages))])
        best = total.argmax(axis=1)
        sure = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        letters = np.diff(np.concatenate([[0], np.cumsum((words.data >= 97) & (words.data <= 122))])[words.at]) > 0
        for i in np.flatnonzero(~letters):
            letters[i] = any(map(str.isalpha, block.column("text")[i].as_py() or ""))
        found = [languages[k] if yes else "und" for k, yes in zip(best, letters, strict=True)]
        columns = {"doc_id": block.column("doc_id"), "lang_pred": pa.array(found, pa.string()), "score": pa.array(np.where(letters, sure, 0.0))}
        yield pa.RecordBatch.from_pydict(columns)


def identify_languages(docs: DataFrame, learn: Column, vocabulary_path: str) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id, text, lang``).

    Languages are learned from the rows where ``learn`` holds and ``lang`` and ``text`` are
    not null, LEARNED_TEXTS of each language at most, picked by a hash of the id. ``score``
    is the probability of the language given the text; of equally likely languages the first by
    name is taken. Repeated rows are learned from and judged as often as they occur. A text that is null or has no letter
    is ``und`` with score 0; so is every text if there is nothing to learn from.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    labelled = docs.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = labelled.select("doc_id", "lang", turn.alias("turn")).where(F.col("turn") <= LEARNED_TEXTS)
    picked = settle(picked.select("doc_id").distinct())
    texts = labelled.join(sized_broadcast(picked), "doc_id").select("lang", "text")
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text")))  # an id may have many rows
    texts = texts.withColumn("turn", turn).where(F.col("turn") <= LEARNED_TEXTS).drop("turn")
    fitted = texts.groupBy("lang").applyInPandas(lambda frame: _fit(frame, vocabulary_path), "lang string, chances binary")
    rows = sorted(fitted.collect())
    if not rows:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    model = np.column_stack([np.frombuffer(r.chances) for r in rows])
    model = np.vstack([model, np.zeros(len(rows))])
    search = partial(_identify, path=vocabulary_path, languages=[r.lang for r in rows], model=model)
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, lang_pred string, score double")
