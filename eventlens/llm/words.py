"""Vectorised word splitting and hashing over Arrow text columns.

Words are maximal runs of bytes other than space and ``\\t \\n \\v \\f \\r``.
All functions work on numpy arrays that cover many texts at once, cut into
slices of at most about a megabyte so that memory stays flat whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
# For work that needs arrays of many times the size of its texts.
SHORT_SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD1342543DE82EF95)
_BYTE_VALUES = np.random.default_rng(20240917).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Texts(NamedTuple):
    """Neighbouring rows of a column: row numbers ``first`` to ``last`` (exclusive)."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """One entry per word: its text's position in the slice, byte span and hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into slices of about ``max_bytes``; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, base: np.uint64, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        _powers[kind] = np.multiply.accumulate(factors)
    return _powers[kind]


def hash_runs(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of runs of ``values``; equal runs have equal hashes wherever they stand."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power("up", _BASE, len(values) + 1)[:len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * _power("down", _BASE_INVERSE, len(values) + 1)[start])


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans."""
    return hash_runs(_BYTE_VALUES[data], start, end)


def split_words(texts: Texts) -> Words:
    """All words of a slice, in order."""
    data, offsets = texts.data, texts.offsets
    inside = ~IS_SPACE[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(np.searchsorted(offsets, start, side="right") - 1, start, end, hash_spans(data, start, end))


def runs_of(text: np.ndarray, count: int) -> np.ndarray:
    """Start of each text's words in a word array, with the total at the end."""
    return np.searchsorted(text, np.arange(count + 1))


def ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (first word) and hashes of all runs of ``size`` words within one text."""
    count = len(words.hash) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(words.text[:count] == words.text[size - 1:])
    value = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        value = value * _STEP + words.hash[k:k + count]
    return at, mix(value[at])


class HashMemo:
    """A bounded memory from 64-bit hashes to integers, looked up for whole arrays.

    Each hash has two places; if both are taken it is not kept, so callers
    must be ready to compute a value again.
    """

    def __init__(self, bits: int) -> None:
        self.shift = np.uint64(bits)
        self.mask = np.uint64((1 << bits) - 1)
        self.keys = np.zeros(1 << bits, dtype=np.uint64)
        self.values = np.zeros(1 << bits, dtype=np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values, and the positions of hashes that are not known."""
        place = hashes & self.mask
        values = self.values[place]
        other = np.flatnonzero(self.keys[place] != hashes)
        if len(other):
            place = (hashes[other] >> self.shift) & self.mask
            values[other] = self.values[place]
            other = other[self.keys[place] != hashes[other]]
        return values, other

    def add(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Keep distinct hashes for which a place is free."""
        for shift in (np.uint64(0), self.shift):
            place = (hashes >> shift) & self.mask
            free = self.keys[place] == 0
            self.keys[place[free]], self.values[place[free]] = hashes[free], values[free]
            left = self.keys[place] != hashes
            hashes, values = hashes[left], values[left]
