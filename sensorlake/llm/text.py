"""Vectorised splitting and hashing of words for work inside Arrow batches.

Words are runs of bytes other than the ASCII white space 0x20 and 0x09-0x0D, with A-Z lowered.
Each word gets a 64-bit hash: a polynomial over random byte codes, taken from running sums, so
that no Python code runs per word. At 10 billion different words a handful share a hash.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is worked on in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 21

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of ordered pairs of hashes."""
    return mix(first * _FACTOR + second)


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _FACTOR)
_CODES[65:91] = _CODES[97:123]
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
# Letters, digits and every byte of a non-ASCII character: words without ASCII punctuation.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

def release_memory() -> None:
    """Hand freed memory back to the system, as Python workers live on between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


# Stands before the first word and after the last one of a text.
BORDER = np.uint64(1)

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, factor in (("up", _FACTOR), ("down", _INVERSE)):
            table = np.full(max(n, SLICE_BYTES), factor, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table)
    return _powers["up"], _powers["down"]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part hold about ``limit`` bytes, one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(sizes):
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield batch.slice(at, end - at)
        at = end


class Words:
    """The words of a column of texts, in order: ``start`` and ``end`` in ``data``, ``counts`` by text."""

    def __init__(self, texts: pa.Array, inside: np.ndarray = NOT_SPACE):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        n = len(texts)
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
        raw = texts.buffers()[2]
        self.data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]] if raw is not None else np.zeros(0, np.uint8)
        self.bounds = bounds - bounds[0]
        word = inside[self.data]
        border = np.zeros(len(word) + 1, bool)
        border[self.bounds] = True
        before = np.zeros(len(word), bool)
        before[1:] = word[:-1]
        after = np.zeros(len(word), bool)
        after[:-1] = word[1:]
        self.start = np.flatnonzero(word & (~before | border[:-1]))
        self.end = np.flatnonzero(word & (~after | border[1:])) + 1
        self.counts = np.diff(np.searchsorted(self.start, self.bounds))
        self._sums = None

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first ``longest`` bytes."""
        up, down = _power_tables(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_CODES[self.data] * up[:len(self.data)], out=self._sums[1:])
        end = self.end if longest is None else np.minimum(self.end, self.start + longest)
        size = (end - self.start).astype(np.uint64)
        return mix((self._sums[end] - self._sums[self.start]) * down[self.start] + size)


def token_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context and token of every position of the texts, and the number of positions of each."""
    words = Words(texts)
    counts = words.counts + 1
    ends = np.cumsum(counts) - 1
    tokens = np.full(int(counts.sum()), BORDER)
    inner = np.ones(len(tokens), bool)
    inner[ends] = False
    tokens[inner] = words.hashes()
    return np.concatenate(([BORDER], tokens[:-1])), tokens, counts
