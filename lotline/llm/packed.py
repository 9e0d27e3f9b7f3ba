"""Whole Arrow columns of text handled as one byte array.

Word limits, word hashes and shingle hashes of many texts come from a few array
operations over their joint UTF-8 bytes instead of a Python loop over words.
Work goes in pieces of about ``PIECE_BYTES``, which bounds a worker's memory;
a longer text is a piece of its own. NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_FIRST, _SECOND = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits; one-to-one."""
    x = (x ^ (x >> np.uint64(33))) * _FIRST
    x = (x ^ (x >> np.uint64(33))) * _SECOND
    return x ^ (x >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each text begins and ends in them."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    joint = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return joint[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, bounds) of consecutive rows with about piece_bytes together."""
    data, bounds = text_bytes(column)
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + piece_bytes, side="right")) - 1)
        yield row, end, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Truth table over the 256 byte values; ranges include both ends."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


BLANKS = byte_set((0x20, 0x20), (0x09, 0x0D))


def lower_case() -> np.ndarray:
    """Byte values with A-Z mapped to a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


LOWER = lower_case()


def word_limits(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text (one more entry than texts)."""
    inside = ~breaks[data]
    n = len(data)
    before, after = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
    before[1:], after[: max(n - 1, 0)] = inside, inside[1:]
    before[bounds] = False
    after[bounds[bounds > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before[:n])
    ends = np.flatnonzero(inside & ~after[:n]) + 1
    return starts, ends, np.searchsorted(starts, bounds)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
    """64-bit hash of every data[start:end], independent of its place; fold maps bytes first."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << max(10, int(len(data)).bit_length()))
    values = _byte_values() if fold is None else _byte_values()[fold]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and how many precede each text.

    A text of fewer words, but not none, has one shingle: its whole sequence.
    """
    counts = np.diff(first)
    short = (counts > 0) & (counts < size)
    left = np.repeat(first[1:], counts) - np.arange(first[0], first[-1])
    valid = left >= size
    valid[first[:-1][short] - first[0]] = True
    total = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        factor = np.uint64(int(_byte_values()[k % 256]) | 1)
        part = hashes[k:] * factor
        part[left[: len(part)] <= k] = 0
        total[: len(part)] += part
    total = mixed(total + np.minimum(left, size).astype(np.uint64))
    before = np.concatenate([[0], np.cumsum(valid)])
    return total[valid], before[first - first[0]]
