"""Token ids of whole texts by a byte-level BPE file of the tokenizers library.

Texts are cut before spaces that begin a token anyway, and each distinct unit between two
cuts is encoded once, which changes no id. Natural text repeats its words, so most of the
work is looking units up.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa

from cadence.llm.words import Slots, hash_spans, text_buffer

#: The id that closes each document.
END_ID = 2
#: Encoded units that a worker remembers, and new ones that it encodes at a time. The tokenizer
#: needs some hundred bytes a token, and a worker keeps for later tasks what it once took.
REMEMBERED = 1_000_000
LEARNED_AT_ONCE = 10_000

# A space followed by one of these bytes begins a token, whatever stands before it: ASCII
# beyond the space, and first bytes of characters that are never white space.
OPENS = np.zeros(256, bool)
OPENS[0x21:0x7F] = True
OPENS[0xC3:0xF5] = True
OPENS[0xE1:0xE4] = False


def _joins_lines(unit: str) -> bool:
    """Whether a line end before or after the unit is a token of its own."""
    first = unit[1:2] if unit[0] == " " else unit[0]
    last = unit[-1]
    return "\n" not in unit and first != "" and not first.isspace() and (last.isalnum() or "!" <= last <= "~")


class Encoder:
    """Encodes Arrow arrays of texts to the ids that the tokenizer gives for each text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.met, self.place = Slots(), np.zeros(0, np.int64)
        self.ids, self.begin = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, units: list[str]) -> None:
        """Encode units, most of them as lines of longer texts, whose ids fall apart again at
        the line ends."""
        plain = np.array([_joins_lines(u) and not any(name in u for name in self.special) for u in units])
        lines = [u for u, yes in zip(units, plain, strict=True) if yes]
        others = [u for u, yes in zip(units, plain, strict=True) if not yes]
        together = self._encoded(["\n".join(lines[k : k + 1000]) for k in range(0, len(lines), 1000)])
        ids = np.concatenate([x for part in together for x in (part, self.line_end)] or [[]]).astype(np.uint32)
        breaks = np.flatnonzero(ids == self.line_end[0])
        alone = self._encoded(others)
        sizes = np.concatenate([np.diff(breaks, prepend=-1) - 1, [len(x) for x in alone]]).astype(np.int64)
        place = np.empty(len(units), np.int64)
        place[np.argsort(~plain, kind="stable")] = len(self.begin) - 1 + np.arange(len(units))
        self.place = np.concatenate([self.place, place])
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, np.delete(ids, breaks), *alone])

    def _uncut(self, data: np.ndarray, at: np.ndarray) -> list[int]:
        """Texts that name a special token: the tokenizer splits there first, so they stay whole."""
        whole = data.tobytes()
        names = [name.encode() for name in self.special if name.encode() in whole]
        return [i for i in range(len(at) - 1) if any(name in whole[at[i] : at[i + 1]] for name in names)] if names else []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by END_ID, and where each text begins (and the end).
        A null text is empty."""
        data, at = text_buffer(texts)
        opens = np.zeros(len(data) + 1, bool)
        opens[: max(len(data) - 1, 0)] = (data[:-1] == 0x20) & OPENS[data[1:]]
        for i in self._uncut(data, at):
            opens[at[i] : at[i + 1]] = False
        opens[at] = True
        starts = np.flatnonzero(opens[: len(data)])
        ends = np.append(starts[1:], len(data))[: len(starts)]
        keys, where, unit = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.place) > REMEMBERED:
            self._forget()
        numbers, new = self.met.number(keys)
        if len(new):
            whole = data.tobytes()
            for k in range(0, len(new), LEARNED_AT_ONCE):
                at_once = where[new[k : k + LEARNED_AT_ONCE]]
                spans = zip(starts[at_once].tolist(), ends[at_once].tolist(), strict=True)
                self._learn([whole[a:b].decode() for a, b in spans])
        slot = self.place[numbers][unit]
        sizes = self.begin[slot + 1] - self.begin[slot]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.begin[slot] - total[:-1], sizes) + np.arange(total[-1])]
        first = total[np.searchsorted(starts, at)]
        return np.insert(ids, first[1:], END_ID), first + np.arange(len(first))


@cache
def encoder(path: str) -> Encoder:
    """One encoder per Python worker, which serves many tasks."""
    return Encoder(path)
