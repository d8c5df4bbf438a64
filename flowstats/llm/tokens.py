"""Exact tokenizer ids of whole texts, at the cost of encoding each distinct word once.

BPE tokenizers cut a text into words before they merge anything. ``encode``
cuts texts at places that are word limits for every common split pattern (a
space before a visible character, a letter before a comma or stop, a single
line feed between visible characters), lets the tokenizers library encode the
pieces it has not met yet, and strings the ids together with numpy. The ids
equal those of the whole text, in which a written special token such as
``<|endoftext|>`` gets its own id.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa

from flowstats.llm.text_batches import flat_bytes

#: Pieces that a Python worker remembers (about 150 bytes each) before it starts afresh.
REMEMBERED = 1 << 20
#: Pieces handed to the tokenizer as one text, with a special token between them.
JOINED = 100

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_STOP = np.zeros(256, bool)
_STOP[list(b",.;:!?")] = True
# ASCII graphics and the lead bytes of UTF-8 blocks that hold no white space.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_VISIBLE[0xC3:0xE1] = True


class Encoder:
    """Encodes texts with the tokenizer file at ``path``; remembers pieces between batches."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.plain = Tokenizer.from_file(path)
        self.joining = Tokenizer.from_file(path)
        special = [(i, t.content) for i, t in self.plain.get_added_tokens_decoder().items()
                   if t.special]
        self.between, self.mark = special[-1] if special else (None, None)
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids = np.empty(1 << 20, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _ids_of(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids and sizes of ``pieces``."""
        if self.mark is None or any(self.mark[:2] in p for p in pieces):
            lists = [e.ids for e in self.plain.encode_batch_fast(pieces, add_special_tokens=False)]
            return (np.concatenate([np.asarray(x, np.uint32) for x in lists]),
                    np.fromiter(map(len, lists), np.int64, len(lists)))
        ids = np.asarray(self.joining.encode_batch_fast(
            [self.mark.join(pieces) + self.mark], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(ids == self.between)
        return ids[ids != self.between], np.diff(ends, prepend=-1) - 1

    def _learn(self, pieces: list[str]) -> None:
        found = [self._ids_of(pieces[i: i + JOINED]) for i in range(0, len(pieces), JOINED)]
        ids = np.concatenate([x for x, _ in found])
        sizes = np.concatenate([x for _, x in found])
        used = self.ends[-1]
        if used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[:used], np.empty(used + len(ids), np.uint32)])
        self.ids[used: used + len(ids)] = ids
        self.rows.update(zip(pieces, range(len(self.rows), len(self.rows) + len(pieces))))
        self.ends = np.concatenate([self.ends, used + np.cumsum(sizes)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in one flat array, and the n + 1 offsets of the rows in it."""
        data, rows = flat_bytes(texts)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(rows), np.int64)
        starts = _word_starts(data, rows)
        offsets = np.append(starts, len(data)).astype(np.int32)
        coded = pa.Array.from_buffers(
            pa.string(), len(starts),
            [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False)
        if len(self.rows) > REMEMBERED:
            self._forget()
        known = np.fromiter(map(self.rows.get, pieces, repeat(-1)), np.int64, len(pieces))
        new = known < 0
        if new.any():
            known[new] = np.arange(len(self.rows), len(self.rows) + new.sum())
            self._learn(pieces[new].tolist())
        index = known[coded.indices.to_numpy()]
        sizes = self.ends[index + 1] - self.ends[index]
        ends = np.cumsum(sizes)
        at = np.repeat(self.ends[index] - (ends - sizes), sizes)
        at += np.arange(len(at))
        return self.ids[at], np.append(0, ends)[np.searchsorted(starts, rows)]


def _word_starts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Byte positions where a text or a word certainly starts."""
    now, before = data[1:], data[:-1]
    letter = _LETTER[before]
    letter[1:] |= (data[:-2] == 0xC3) & (before[1:] != 0x97) & (before[1:] != 0xB7)
    start = np.zeros(len(data), bool)
    start[:-1] = (before == 0x20) & _VISIBLE[now]
    start[1:] |= letter & _STOP[now]
    # Line feeds after other white space may form one token at a piece's end, but two in the text.
    start[2:] |= _VISIBLE[data[:-2]] & (before[1:] == 0x0A) & _VISIBLE[now[1:]]
    filled = rows[:-1] < rows[1:]
    last = rows[1:][filled] - 1
    start[last] &= data[last] != 0x20  # what follows this space is another text
    start[rows[:-1][filled]] = True
    return np.flatnonzero(start)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """This Python worker's encoder for ``path``, kept from task to task."""
    return Encoder(path)


def append_id(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same rows with ``end_id`` after each."""
    ends = offsets[1:] + np.arange(1, len(offsets))
    out = np.full(len(ids) + len(offsets) - 1, end_id, np.uint32)
    keep = np.ones(len(out), bool)
    keep[ends - 1] = False
    out[keep] = ids
    return out, np.append(0, ends)
