"""Vectorised words and word hashes of whole texts, for use inside Arrow tasks.

A batch of texts is walked in slices of a few hundred kilobytes, so that a task's working memory depends on the slice
and on its longest text, not on the number of rows in a batch.  Words are maximal runs of bytes outside a separator
class; A-Z count as a-z unless a caller asks for ``cased`` words.  Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

# Separators of the kinds of words in use: ASCII white space, every ASCII character but digits and letters, and every one
# but letters.
WHITE_SPACE = [0x20, *range(0x09, 0x0E)]
NOT_ALPHANUMERIC = [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
NOT_LETTERS = [*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x + np.uint64((salt * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def separator_table(separators: list[int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[separators] = True
    return table


_CASED_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_VALUES = _CASED_VALUES.copy()
_VALUES[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, grown when a longer text comes along."""
    if len(_powers[0]) < length:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(length, base, dtype=np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ranges ``starts:ends`` of a sequence of random byte values, wherever in it they stand."""
    power, inverse = _power_tables(max(len(values), SLICE_BYTES) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


class Words:
    """The words of a slice of texts.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``; ``starts`` and ``ends`` are byte positions in the slice.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, cased: bool = False):
        n = len(data)
        apart = np.ones(n + 2, dtype=bool)
        apart[1:-1] = separators[data]
        inside = ~apart
        before, after = apart[:-1].copy(), apart[1:].copy()
        before[offsets] = True  # a text begins: what stands before belongs to another one
        after[offsets] = True
        self.starts = np.flatnonzero(inside[1:-1] & before[:n])
        self.ends = np.flatnonzero(inside[1:-1] & after[1:]) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.hashes = range_hashes((_CASED_VALUES if cased else _VALUES)[data], self.starts, self.ends)


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null texts are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data, offsets


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a column into runs of rows of about ``slice_bytes``: first row, bytes, offsets from 0."""
    data, offsets = string_buffers(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        last = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        last = min(rows, max(last, row + 1))
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; fewer words make one shingle, none make none."""
    count = len(words) - size + 1
    if len(words) == 0:
        return words
    if count < 1:
        size, count = len(words), 1
    total = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        total *= _BASE
        total += words[k:k + count]
    return np.unique(mix(total))
