"""Words of whole texts, found and hashed with array arithmetic on Arrow batches.

A word is a run of bytes other than ASCII white space. Hashes are 64-bit and equal on every
executor. Texts are worked on in small blocks, as the arrays take some hundred bytes for each byte
of text and a Python worker keeps memory that it once took. A task's memory so does not depend on
how many rows a batch holds; only one text has to fit whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 500_000
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (an invertible mix)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
STEP = 0x5851F42D4C957F2D
STEP_BACK = pow(STEP, -1, 2**64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of STEP and of its inverse modulo 2^64, for positions below n."""
    if len(_powers[0]) < n:
        for k, base in enumerate((STEP, STEP_BACK)):
            table = np.full(max(n, BLOCK_BYTES), base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table)
    return _powers


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and where each begins (one more entry than texts); null is empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about BLOCK_BYTES of text; a longer text gets its own slice."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_buffer(batch.column(text))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(at, at[begin] + BLOCK_BYTES, "right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end


class Words:
    """Words of a slice of texts, as byte spans of ``data``.

    Text i has the bytes at[i]:at[i+1] and the words first[i]:first[i+1]. ``table`` replaces
    each byte by another first, such as LOWER for ASCII letters in lower case.
    """

    def __init__(self, texts: pa.Array, table: np.ndarray | None = None):
        self.data, self.at = text_buffer(texts)
        if table is not None:
            self.data = table[self.data]
        solid = ~SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.at] = True
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1] | edge[1:-1]
        ends[:-1] &= ~solid[1:] | edge[1:-1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, self.at)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """One hash per word, of its bytes."""
        return hash_spans(self.data, self.starts, self.ends)

    def row_of(self) -> np.ndarray:
        """For each word, the index of its text in the slice."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def rooms(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.first[1:], self.counts()) - np.arange(len(self.starts))


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes byte spans of a buffer, each from two running sums over it."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODE[data] * up[: len(data)], out=total[1:])
    return lambda starts, ends: mix((total[ends] - total[starts]) * down[starts])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span."""
    return span_hasher(data)(starts, ends)


def hash_runs(hashes: np.ndarray, starts: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of ``length`` consecutive words from each start; the runs must lie within one text."""
    factor = np.uint64((0x9E3779B97F4A7C15 + 2 * seed * 0x632BE59BD9B4E019) % 2**64)
    out = np.full(len(starts), seed + 1, np.uint64)
    for k in range(length):
        out = out * factor + hashes[starts + k]
    return mix(out)


class Slots:
    """Running numbers of hashes met so far, so that work on equal spans is done once."""

    def __init__(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def number(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of distinct sorted hashes, and which of them are new (numbered on in order)."""
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        new = np.flatnonzero(~known)
        numbers = len(self.keys) + np.arange(len(new))
        self.keys, self.slots = np.insert(self.keys, at[new], keys[new]), np.insert(self.slots, at[new], numbers)
        return self.slots[np.searchsorted(self.keys, keys)], new
