"""Words and word shingles of whole Arrow text columns, found and hashed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z. NULL texts have no words. Nothing here depends on Spark: the functions run
inside Arrow-batched tasks, on slices of bounded size, so memory follows the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; a longer text is worked on alone.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values() -> np.ndarray:
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    return mix(lower + np.uint64(1))


_BYTE_VALUES = _byte_values()


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            factors[0] = 1
            _powers[k] = np.cumprod(factors)
    return _powers[0][:n], _powers[1][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than rows) and UTF-8 bytes of a text column; NULL counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, ends, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8)
    ends = np.frombuffer(ends, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    ends = ends.astype(np.int64)
    return ends - ends[0], np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges (start, stop) whose texts hold at most `most` bytes, or one row."""
    ends = text_bytes(texts)[0][1:]
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield start, stop
        start = stop


@dataclass
class Words:
    """Words of some texts in order: byte span and hash of each, and each row's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(texts: pa.Array) -> Words:
    """Every word of every text."""
    offsets, data = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges + 1]
    closes[edges - 1] = inside[edges]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start])
    return Words(data, start, end, hashes, np.searchsorted(start, offsets))


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of `width` words, in order, and each row's first one.

    A row with fewer words, but at least one, has its whole word sequence as its only shingle.
    """
    counts = np.diff(found.first)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(sizes)))
    out = np.zeros(first[-1], np.uint64)
    n = len(found.hash) - width + 1
    if n > 0:
        runs = np.full(n, width, np.uint64)
        for k in range(width):
            runs = (runs + found.hash[k:k + n]) * _BASE
        long = counts >= width
        inside = np.ones(len(found.hash), bool)
        ends = found.first[1:][counts > 0]
        for k in range(1, width):
            inside[np.maximum(ends - k, 0)] = False
        short = np.repeat(~long, counts)
        keep = inside[:n] & ~short[:n]
        out[np.repeat(long, sizes)] = runs[keep]
    for size in range(1, width):
        rows = np.flatnonzero(counts == size)
        value = np.full(len(rows), size, np.uint64)
        for k in range(size):
            value = (value + found.hash[found.first[rows] + k]) * _BASE
        out[first[rows]] = value
    return mix(out), first


def distinct_by_row(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, and each row's first one."""
    values = values.copy()
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[first[:-1][first[:-1] < len(values)]] = True
    total = np.concatenate(([0], np.cumsum(keep)))
    return values[keep], total[first]


class Members:
    """Fast test of which 64-bit values lie in a fixed sorted set: a bitmap first, then a search."""

    def __init__(self, keys: np.ndarray, bits: int = 20):
        self.keys, self.shift = keys, np.uint64(64 - bits)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[(keys >> self.shift).astype(np.int64)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in `values` that are in the set, and their places in the sorted keys."""
        if not len(self.keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.seen[(values >> self.shift).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.keys, values[at]), len(self.keys) - 1)
        hit = self.keys[place] == values[at]
        return at[hit], place[hit]
