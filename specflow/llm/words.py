"""Words of whole texts as numpy arrays, read from Arrow string columns in blocks of bounded size.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Words are represented by 64-bit hashes of their UTF-8 bytes, so a block of
texts is split and hashed by a few array operations instead of one Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 1_000_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@lru_cache(1)
def _byte_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether a byte separates words; a random number per byte, as is and with A-Z lower-cased."""
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    plain = np.random.default_rng(20240501).integers(1, 1 << 63, 256, np.uint64)
    lower = plain.copy()
    lower[65:91] = plain[97:123]
    return space, plain, lower


@lru_cache(4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers_to(base: np.uint64, n: int) -> np.ndarray:
    """base^0 ... base^(n-1) modulo 2^64, in tables whose size is a power of two."""
    return _powers(int(base), 1 << max(12, (n - 1).bit_length()))[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class WordBlock:
    """Some consecutive rows of a batch and the words of their texts.

    ``hashes`` holds one hash per word; the words of row ``i`` are
    ``hashes[first[i]:first[i + 1]]``. ``start`` and ``end`` are the words' byte positions in
    ``data``, and ``bounds[i]:bounds[i + 1]`` the bytes of row ``i``.
    """

    rows: slice
    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the byte offsets of its rows; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)), bounds


def row_blocks(bounds: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Consecutive rows holding about ``block_bytes`` bytes; a longer row is a block of its own."""
    at = 0
    while at < len(bounds) - 1:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + block_bytes, "right")) - 1)
        yield slice(at, to)
        at = to


def word_blocks(column: pa.Array, lower: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """Split and hash the words of a string column. ``lower`` ignores the case of A-Z."""
    space, plain, folded = _byte_tables()
    data, offsets = text_bytes(column)
    for rows in row_blocks(offsets, block_bytes):
        bounds = offsets[rows.start:rows.stop + 1] - offsets[rows.start]
        own = data[offsets[rows.start]:offsets[rows.stop]]
        # a separator before the first byte and after the last; rows are cut apart at their bounds
        word = np.zeros(len(own) + 2, bool)
        word[1:-1] = ~space[own]
        begins = word[1:-1] & ~word[:-2]
        ends = word[1:-1] & ~word[2:]
        cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(own))]
        begins[cuts] = word[1:-1][cuts]
        ends[cuts - 1] = word[1:-1][cuts - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.zeros(len(own) + 1, np.uint64)
        np.cumsum((folded if lower else plain)[own] * _powers_to(_MULTIPLIER, max(1, len(own)))[:len(own)], out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * _powers_to(_INVERSE, max(1, len(own)))[start] + (end - start).astype(np.uint64))
        yield WordBlock(rows, own, bounds, start, end, np.searchsorted(start, bounds), hashes)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for every ``width`` consecutive words, also across rows (the caller leaves those out)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out *= _MULTIPLIER
        out += hashes[k:k + n]
    return mix(out)
