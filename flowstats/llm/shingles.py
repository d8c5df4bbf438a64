"""Hashed word shingles of whole texts and MinHash signatures, in numpy."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

from flowstats.llm.text_batches import flat_bytes

_RANDOM = np.random.default_rng(20240501)
_BYTE = _RANDOM.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[0x41:0x5B] = _BYTE[0x61:0x7B]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C13)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over all 64."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the n + 1 offsets of the texts in them."""
    data, rows = flat_bytes(texts)
    word = ~_SPACE[data]
    filled = rows[:-1][rows[:-1] < rows[1:]]
    first = word.copy()
    first[1:] &= ~word[:-1]
    first[filled] = word[filled]
    last = word.copy()
    last[:-1] &= ~word[1:]
    last[filled[1:] - 1] = word[filled[1:] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    total = np.append(np.uint64(0), np.cumsum(_BYTE[data] * _powers(_BASE, len(data))))
    hashes = (total[ends + 1] - total[starts]) * _powers(_UNBASE, len(data) + 1)[starts]
    return _mix(hashes), np.searchsorted(starts, rows)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` words as sorted hashes.

    A text with fewer words has all its words as its one shingle; a null text
    or one without words has none.
    """
    words, rows = word_hashes(texts)
    joined = words.copy()
    for k in range(1, width):
        joined[:-k] = _mix(joined[:-k]) + words[k:]
    joined = _mix(joined)
    sets = []
    for a, b in zip(rows.tolist(), rows[1:].tolist()):
        if b - a >= width:
            hashes = np.sort(joined[a: b - width + 1])
            sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
        elif b > a:
            digest = hashlib.blake2b(words[a:b].tobytes(), digest_size=8).digest()
            sets.append(np.frombuffer(digest, np.uint64))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


class MinHash:
    """Signatures of ``size`` positions, each the low byte of one permutation's minimum."""

    BLOCK = 512

    def __init__(self, size: int):
        random = np.random.default_rng(7)
        self.factor = random.integers(0, 1 << 31, (size, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        self.shift = random.integers(0, 1 << 32, (size, 1), np.uint32)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factor), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(short), self.BLOCK):
            block = self.factor * short[at: at + self.BLOCK]
            block ^= block >> np.uint32(15)
            block *= np.uint32(0x2C1B3C6D)
            block += self.shift
            np.minimum(least, block.min(axis=1), out=least)
        return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
