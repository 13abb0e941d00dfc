"""Vectorised splitting and hashing of UTF-8 text in Arrow columns.

Texts are handled as one byte array with row offsets, in blocks of rows, so
memory stays near a few times the longest text whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Hashes are polynomials modulo 2**64 over one random number per byte value;
# spans longer than SPAN bytes are hashed in pieces of that length.
SPAN = 1 << 15
BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(BASE, -1, 1 << 64)
BLOCK_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible bit mixer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    values = np.full(SPAN + 1, base, np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
POWERS = _powers(BASE)
INVERSE_POWERS = _powers(INVERSE_BASE)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's UTF-8 bytes and its rows' offsets; null reads as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows ``first, last, bytes, offsets`` with a bounded number of bytes each."""
    data, offsets = column_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def runs(kinds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of equal non-zero ``kinds`` within rows: starts, ends, and each row's first run."""
    edge = np.ones(len(kinds) + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=edge[1:-1])
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    filled = kinds[edges[:-1]] != 0
    starts, ends = edges[:-1][filled], edges[1:][filled]
    return starts, ends, np.searchsorted(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs without ASCII white space): starts, ends, and each row's first word."""
    return runs((~SPACE[data]).view(np.int8), offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes; the spans are in order and do not overlap."""
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = int(np.searchsorted(ends, low + SPAN, "right"))
        if j <= i:
            for at in range(low, int(ends[i]), SPAN):
                piece = data[at:min(at + SPAN, int(ends[i]))]
                value = (BYTE_VALUES[piece] * POWERS[:len(piece)]).sum(dtype=np.uint64)
                out[i:i + 1] = mix(out[i:i + 1] * np.uint64(BASE) + value)
            i += 1
            continue
        piece = data[low:int(ends[j - 1])]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[piece] * POWERS[:len(piece)], out=sums[1:])
        begin = starts[i:j] - low
        out[i:j] = mix((sums[ends[i:j] - low] - sums[begin]) * INVERSE_POWERS[begin])
        i = j
    return out
