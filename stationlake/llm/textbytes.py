"""Hashes of the words of whole Arrow text columns, computed in numpy.

A polynomial hash modulo 2**64 over the running bytes of a batch gives the
hash of any stretch of it from two prefix sums, so no Python object is made
per word.  The hashes depend on the bytes alone: every task on every machine
computes the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
LOWER_BYTE_VALUES = BYTE_VALUES.copy()
LOWER_BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hash base, and of its inverse."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        for_base = np.full(size, _BASE, np.uint64)
        for_base[0] = 1
        _powers = np.cumprod(for_base)
        for_inverse = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        for_inverse[0] = 1
        _inverses = np.cumprod(for_inverse)
    return _powers, _inverses


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and its row offsets into them; null counts as empty."""
    return binary_bytes(pc.fill_null(column, "").cast(pa.large_string()))


def binary_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text or binary column without nulls, and its row offsets into them."""
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every stretch, one stretch after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def running_hash(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Prefix sums from which ``stretch_hash`` gets the hash of any stretch."""
    powers, _ = power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[:len(data)], out=sums[1:])
    return sums


def stretch_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start up to its end."""
    _, inverses = power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first byte and end of every run of bytes other than ASCII white space."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    space = IS_SPACE[data]
    after = np.concatenate(([True], space[:-1]))
    after[offsets[:-1][offsets[:-1] < len(data)]] = True
    before = np.concatenate((space[1:], [True]))
    before[offsets[1:][offsets[1:] > 0] - 1] = True
    starts, ends = np.flatnonzero(~space & after), np.flatnonzero(~space & before) + 1
    return np.searchsorted(offsets[1:], starts, side="right"), starts, ends


def lowered_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word, A-Z taken as a-z."""
    data, offsets = text_bytes(column)
    rows, starts, ends = word_bounds(data, offsets)
    return rows, stretch_hash(running_hash(data, LOWER_BYTE_VALUES), starts, ends) if len(starts) else starts.astype(np.uint64)


def shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``width`` words; a shorter row is one shingle of all its words."""
    rows, words = lowered_words(column)
    counts = np.bincount(rows, minlength=len(column)) if len(rows) else np.zeros(len(column), np.int64)
    first = np.cumsum(counts) - counts
    lengths = np.minimum(counts, width)
    made = np.where(counts > 0, counts - lengths + 1, 0)
    row = np.repeat(np.arange(len(column)), made)
    start = np.arange(len(row)) - np.repeat(np.cumsum(made) - made, made) + first[row]
    total = mix(lengths[row].astype(np.uint64))
    factors = mix(np.arange(101, 101 + width, dtype=np.uint64)) | np.uint64(1)
    for k in range(width):
        there = k < lengths[row]
        total[there] += words[start[there] + k] * factors[k]
    return row, mix(total)
