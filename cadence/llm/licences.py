"""Find licences in documents: whole texts and short notices, also with words changed, missing
or added.

Runs of words of each template are hashed and winnowed to some fingerprints, which an inverted
index maps to their places. A document's own runs of words look up candidates there, and each
candidate is aligned with its template word by word, within a band around the place that the
fingerprints suggest.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cadence.llm.words import LOWER, SPACE, Words, blocks, hash_runs

#: GNU licences: short name, full name and versions.
GNU = [
    ("GPL", "GNU General Public License", ["2.0", "3.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
]
#: Creative Commons licences: short and full names of their elements.
COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Other notices, as they are commonly put into texts.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("BSD-3-Clause", "Released under the 3-Clause BSD License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC0-1.0", "Released under CC0 1.0 into the public domain"),
    ("all-rights-reserved", "All rights reserved"),
]
#: Templates of so many words are whole texts.
WHOLE = 60
#: Words of a run and runs per fingerprint, for whole texts. Share of the fingerprints that a
#: candidate needs, and words by which it may drift.
RUN, WINDOW, VOTES, DRIFT = 6, 8, 0.2, 64
#: Letters in lower case; ASCII marks part words like white space.
PLAIN = np.where(SPACE | np.array([c < 128 and not chr(c).isalnum() for c in range(256)]), 0x20, LOWER).astype(np.uint8)


def public_licences() -> list[tuple[str, str]]:
    """Licence and template: the whole texts kept beside this module, and their usual notices."""
    found = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in sorted((files(__package__) / "licence_texts").iterdir(), key=str)]
    for short, name, versions in GNU:
        for version in versions:
            found.append((f"{short}-{version}", f"Licensed under the {name}, version {version.removesuffix('.0')}"))
            found.append((
                f"{short}-{version}",
                f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, "
                f"either version {version.removesuffix('.0')} of the License, or (at your option) any later version",
            ))
    for short, name in COMMONS.items():
        found.append((f"CC-{short}-4.0", f"Licensed under CC {short} 4.0"))
        found.append((f"CC-{short}-4.0", f"Licensed under a Creative Commons {name} 4.0 International License"))
    return found + NOTICES


def winnowed(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash of each ``window`` neighbours."""
    if len(hashes) <= window:
        return np.flatnonzero(hashes == hashes.min()) if len(hashes) else np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(np.arange(len(views)) + views.argmin(axis=1))


def align(template: np.ndarray, text: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Most words of ``template`` found in order in ``text`` within ``band`` words around ``shift``,
    and the first and last word there (end excluded)."""
    width = 2 * band + 1
    score = np.zeros((len(template) + 1, width), np.int64)
    columns = np.arange(len(template))[:, None] + shift - band + np.arange(width)
    inside = (columns >= 0) & (columns < len(text))
    equal = inside & (text[np.clip(columns, 0, len(text) - 1)] == template[:, None])
    for i in range(len(template)):
        skipped = np.append(score[i, 1:], 0)
        score[i + 1] = np.maximum.accumulate(np.maximum(score[i] + equal[i], skipped))
    i, d = len(template), int(score[-1].argmax())
    best, places = int(score[-1, d]), []
    while i and score[i, d]:
        if d and score[i, d - 1] == score[i, d]:
            d -= 1
        elif equal[i - 1, d] and score[i - 1, d] + 1 == score[i, d]:
            places.append(columns[i - 1, d])
            i -= 1
        else:
            i, d = i - 1, d + 1
    return best, int(places[-1]) if places else 0, int(places[0]) + 1 if places else 0


class Index:
    """Templates as word hashes, and where each fingerprint occurs in them.

    Whole texts have winnowed fingerprints of RUN words. Notices have all their runs of three
    words, or of two if they are shorter than ten words: of those in which four words of five are
    right, few have no such run unchanged."""

    def __init__(self, templates: Iterable[tuple[str, str]]):
        self.names, texts = zip(*templates, strict=True)
        words = Words(pa.array(texts, pa.string()), PLAIN)
        hashes = words.hashes()
        self.words = [hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        self.prints = np.zeros(len(texts), np.int64)
        self.places: dict[int, dict[int, list[tuple[int, int]]]] = {2: {}, 3: {}, RUN: {}}
        for t, own in enumerate(self.words):
            run = RUN if len(own) >= WHOLE else 3 if len(own) >= 10 else 2
            runs = hash_runs(own, np.arange(len(own) - run + 1), run)
            at = winnowed(runs, WINDOW) if run == RUN else np.arange(len(runs))
            self.prints[t] = len(at)
            for key, place in zip(runs[at].tolist(), at.tolist(), strict=True):
                self.places[run].setdefault(key, []).append((t, place))
        self.keys = {run: np.array(sorted(places), np.uint64) for run, places in self.places.items()}

    def _candidates(self, words: Words, hashes: np.ndarray) -> dict[int, Counter]:
        """For each text, template and shift with the number of fingerprints that suggest them."""
        row, rooms, found = words.row_of(), words.rooms(), defaultdict(Counter)
        for run, keys in self.keys.items():
            if not len(keys):
                continue
            at = np.flatnonzero(rooms >= run)
            runs = hash_runs(hashes, at, run)
            hit = keys[np.minimum(np.searchsorted(keys, runs), len(keys) - 1)] == runs
            for key, k, text in zip(runs[hit].tolist(), at[hit].tolist(), row[at[hit]].tolist(), strict=True):
                for t, place in self.places[run][key]:
                    found[text][t, k - int(words.first[text]) - place] += 1
        return found

    def _placed(self, suggested: Counter) -> Iterator[tuple[int, int, int]]:
        """Template, shift and band of each alignment to try."""
        drifting: dict[int, Counter] = defaultdict(Counter)
        for (t, shift), votes in suggested.items():
            if len(self.words[t]) < WHOLE:
                yield t, shift, -(-len(self.words[t]) // 4)  # more words may not be added
            else:
                drifting[t][shift // DRIFT] += votes
        for t, votes in drifting.items():
            tried: list[int] = []
            for part, _ in votes.most_common():
                near = sum(votes[part + k] for k in (-1, 0, 1))
                if near >= VOTES * self.prints[t] and all(abs(part - other) > 1 for other in tried):
                    tried.append(part)
                    yield t, part * DRIFT + DRIFT // 2, 2 * DRIFT

    def search(self, words: Words, least: float) -> Iterator[tuple[int, str, float, int, int]]:
        """Text, licence, coverage and byte span of each match; of overlapping ones that with the
        most words found, and then the fullest."""
        hashes = words.hashes()
        for text, suggested in self._candidates(words, hashes).items():
            own, found = hashes[words.first[text] : words.first[text + 1]], []
            for t, shift, band in self._placed(suggested):
                template = self.words[t]
                near = own[max(shift - band, 0) : max(shift + band + len(template), 0)]
                if np.isin(template, near).sum() < least * len(template):
                    continue
                matched, begin, end = align(template, own, shift, band)
                coverage = matched / max(len(template), end - begin)
                if coverage >= least:
                    found.append((-matched, -coverage, begin, end, t))
            taken: list[tuple[int, int]] = []
            for _, coverage, begin, end, t in sorted(found):
                if all(end <= a or begin >= b for a, b in taken):
                    taken.append((begin, end))
                    first = words.first[text]
                    yield text, self.names[t], -coverage, int(words.starts[first + begin]), int(words.ends[first + end - 1])


def _scan(batches: Iterator[pa.RecordBatch], templates: list[tuple[str, str]], least: float) -> Iterator[pa.RecordBatch]:
    index = Index(templates)
    for block in blocks(batches):
        words = Words(block.column("text"), PLAIN)
        found = list(index.search(words, least))
        text = np.array([f[0] for f in found], np.int64)
        whole = [block.column("text")[i].as_py().encode() for i in text.tolist()]
        spans = [(f[3] - words.at[f[0]], f[4] - words.at[f[0]]) for f in found]
        columns = {
            "doc_id": block.column("doc_id").take(pa.array(text)),
            "licence": pa.array([f[1] for f in found], pa.string()),
            "coverage": pa.array([f[2] for f in found], pa.float64()),
            "start": pa.array([len(w[:a].decode()) for w, (a, _) in zip(whole, spans, strict=True)], pa.int64()),
            "notice": pa.array([w[a:b].decode() for w, (a, b) in zip(whole, spans, strict=True)], pa.string()),
        }
        yield pa.RecordBatch.from_pydict(columns)


def find_licences(docs: DataFrame, templates: Iterable[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """``doc_id, licence, coverage, start, notice``: one row per licence text or notice in
    ``docs``. ``templates`` are pairs of licence and text, by default :func:`public_licences`.

    ``coverage`` is the share of the template's words found in order (of the notice's own
    words, if it has more), at least ``least``. ``start`` is the notice's first character,
    from 0. Letter case and punctuation don't matter. Null and empty texts have no notice;
    repeated rows report theirs again. Of templates that match equally the first in order is
    reported. Templates have three words or more.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    scan = partial(_scan, templates=list(templates or public_licences()), least=least)
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, licence string, coverage double, start long, notice string")
