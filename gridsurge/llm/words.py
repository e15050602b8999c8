"""Words of whole text columns as arrays of 64-bit hashes.

Word-level operators look at every word of a corpus. Doing that with one Python
object per word costs far more than the work itself, so this module finds the
words of an Arrow text column on its UTF-8 bytes with numpy: one pass gives the
hash of each word and the row it stands in. Text is read in slices of a
quarter of a megabyte, so memory does not depend on how many rows an Arrow batch holds; a
single longer text forms a slice of its own.

A null text has no words, the same as an empty one. A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once.
SLICE_BYTES = 250_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes that belong to words when words are split at ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes that belong to words made of digits, letters and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for positions below ``length``."""
    if len(_powers["up"]) < length:
        size = max(length, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@dataclass
class WordSlice:
    """The words of rows ``first`` to ``first + rows - 1`` of a text column.

    ``hashes`` holds one value per word in text order. Words of row r (counted
    from ``first``) are ``hashes[bounds[r]:bounds[r + 1]]``.
    """

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    _sums: np.ndarray
    _starts: np.ndarray
    _ends: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def counts(self) -> np.ndarray:
        """Words per row."""
        return np.diff(self.bounds)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), self.counts())

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Hash of the first ``length`` bytes of each word, 0 for shorter words."""
        cut = self._starts + length
        long_enough = cut <= self._ends
        cut = np.minimum(cut, self._ends)
        _, down = _power_tables(len(self._sums))
        hashes = mix((self._sums[cut] - self._sums[self._starts]) * down[self._starts] + np.uint64(length))
        return np.where(long_enough, hashes, np.uint64(0))


def text_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each row in them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if len(texts) == 0 or data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose bytes stay within ``limit``, or that hold a single longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(rows, max(first + 1, last))
        yield first, last
        first = last


def word_slices(texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray) -> Iterator[WordSlice]:
    """Every word of a text column, slice by slice; ``word_bytes`` marks the bytes of words."""
    data, offsets = text_buffers(texts)
    for first, last in row_slices(offsets):
        begin = offsets[first]
        part = _LOWER[data[begin:offsets[last]]]
        own = offsets[first:last + 1] - begin
        inside = word_bytes[part]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = own[1:-1]
        edges = edges[(edges > 0) & (edges < len(part))]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(opens)
        ends = np.flatnonzero(closes) + 1
        up, down = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[part] * up[:len(part)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        yield WordSlice(first, hashes, np.searchsorted(starts, own), sums, starts, ends)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive values, in order.

    Runs may cross rows; callers keep those that lie inside one.
    """
    runs = len(hashes) - length + 1
    if runs <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(runs, length, np.uint64)
    for k in range(length):
        out *= _BASE
        out += hashes[k:k + runs]
    return mix(out)


def run_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Positions at which a run of ``length`` words lies inside one row."""
    total = int(bounds[-1])
    if total < length:
        return np.zeros(0, np.int64)
    inside = np.ones(total + 1, dtype=np.int8)
    row_end = np.repeat(bounds[1:], np.diff(bounds))
    inside = np.arange(total) + length <= row_end
    return np.flatnonzero(inside)
