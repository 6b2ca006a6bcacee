"""Words of whole texts as arrays: positions and 64-bit hashes, computed on UTF-8 bytes.

The text operators look at every word of every document. They read Arrow batches and work on the
bytes of many texts at once, so no Python object is made per word. Separators are ASCII
characters, which in UTF-8 never occur inside another character, so splitting bytes gives the
same words as splitting characters.

A word's hash depends only on its bytes. Equal 64-bit hashes are treated as equal words: among ten
million different words the chance of any collision is about 3 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * 2 + 1

BYTES = np.arange(256)
#: ``[^\x20\x09-\x0D]+``: everything but ASCII white space belongs to a word.
NOT_SPACE = ~((BYTES == 0x20) | ((BYTES >= 0x09) & (BYTES <= 0x0D)))
#: ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+`` after lower-casing: digits, letters and non-ASCII characters.
ALPHANUMERIC = (
    ((BYTES >= 0x30) & (BYTES <= 0x39))
    | ((BYTES >= 0x41) & (BYTES <= 0x5A))
    | ((BYTES >= 0x61) & (BYTES <= 0x7A))
    | (BYTES >= 0x80)
)
LOWER = np.where((BYTES >= 0x41) & (BYTES <= 0x5A), BYTES + 32, BYTES).astype(np.uint8)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: np.uint64, size: int) -> np.ndarray:
    """The first ``size`` powers of an odd base, modulo 2**64."""
    return _powers(int(base), max(SLICE_BYTES + 1, 1 << int(size).bit_length()))[:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """Words of consecutive texts. Those of text ``i`` are ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray  # bytes of the texts, one after another, case-folded if asked for
    start: np.ndarray  # of each word, in bytes
    end: np.ndarray
    first: np.ndarray
    sums: np.ndarray  # running sums from which the hash of any run of bytes follows

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from ``start`` up to ``end``, wherever they stand."""
        inverse = powers(BASE_INVERSE, len(self.data) + 1)
        return mixed((self.sums[end] - self.sums[start]) * inverse[start])

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray, fold: bool = True) -> Words:
    """Words of the texts that lie between ``offsets`` in ``data``; ``kind`` marks word bytes."""
    offsets = offsets - offsets[0]
    if fold:
        data = LOWER[data]
    inside = kind[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    before[edges] = False
    start = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    edges = offsets[1:][offsets[1:] > 0] - 1
    after[edges] = False
    end = np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)), out=sums[1:])
    return Words(data, start, end, np.searchsorted(start, offsets), sums)


def text_slices(
    column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, bytes, offsets) of runs of whole texts of about ``limit`` bytes.

    A longer text comes alone and whole. Null counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    pa.default_memory_pool().release_unused()
    low = 0
    while low < len(column):
        high = int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1
        high = min(max(high, low + 1), len(column))
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1]
        low = high


def runs(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``start[i], start[i] + 1, ...`` for ``length[i]`` steps, one run after another."""
    total = int(length.sum())
    if not total:
        return np.zeros(0, np.int64)
    begin = np.cumsum(length) - length
    return np.arange(total) - np.repeat(begin - start, length)


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` consecutive words, by the position of the first."""
    count = len(word_hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = out * BASE + word_hashes[k : k + count]
    return mixed(out)
