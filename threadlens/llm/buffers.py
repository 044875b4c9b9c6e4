"""Whole Arrow text columns as NumPy arrays: words, rolling hashes and blocks of rows.

Texts are handled as the UTF-8 bytes Arrow already holds, many documents at once, so that
no Python code runs per row or per word.  Hashes have 64 bits; equal strings always have
equal hashes, and different strings share one about once in 10^19 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; a longer document is a block of its own.
BLOCK_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets between them (one more than rows); NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def text_blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
                most: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Row blocks of about ``most`` text bytes with the bytes and offsets of column ``text``."""
    for batch in batches:
        data, at = text_bytes(batch.column(batch.schema.get_field_index(text)))
        row = 0
        while row < len(batch):
            end = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
            yield batch.slice(row, end - row), data[at[row]:at[end]], at[row:end + 1] - at[row]
            row = end


class Powers:
    """Powers of the hash base and its inverse, for blocks of ``least`` bytes or the longest seen."""

    def __init__(self, least: int = BLOCK_BYTES) -> None:
        self.least = least
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, self.least + 1)
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE, np.uint64)])
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE_INVERSE, np.uint64)])


def prefix_hashes(data: np.ndarray, powers: Powers, lower: bool = False) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any stretch of ``data``."""
    powers.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * powers.up[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, stop: np.ndarray, powers: Powers) -> np.ndarray:
    return mix((sums[stop] - sums[start]) * powers.down[start])


def words(data: np.ndarray, at: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of ``letters`` (a bool per byte value) and the word offsets of each row."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    stop = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return start, stop, np.searchsorted(start, at)


def row_of(offsets: np.ndarray) -> np.ndarray:
    """The row number of every item, from the item offsets of the rows."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sequence_hashes(values: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` consecutive values within a row, and the run offsets of each row.

    A row of fewer values, but not none, has one run: all of them.
    """
    count = np.diff(offsets)
    runs = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    out = np.r_[0, np.cumsum(runs)]
    first = np.arange(out[-1]) - np.repeat(out[:-1] - offsets[:-1], runs)
    length = np.repeat(np.minimum(count, n), runs)
    total = mix(length.astype(np.uint64))
    padded = np.r_[values, np.zeros(n, np.uint64)]
    for k in range(n):
        total = np.where(length > k, mix(total * np.uint64(_BASE) + padded[first + k]), total)
    return total, out
