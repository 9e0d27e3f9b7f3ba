"""Gear rolling hash and the chunk limits that it defines.

The hash at a byte depends on the 32 bytes up to it and on nothing else, so
chunk limits follow the content: an insertion moves only the limits near it.
"""

from __future__ import annotations

import numpy as np

from lotline.llm.packed import mixed

REACH = 32
_GEAR = mixed(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """hash[i] = (hash[i - 1] << 1) + gear[data[i]], for all i at once by doubling the reach."""
    h = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        if step < len(h):
            h[step:] = h[step:] + (h[:-step] << np.uint32(step))
    return h


def sparse_limits(data: np.ndarray, bits: int) -> np.ndarray:
    """Positions after which the lowest ``bits`` of the hash's high half are zero: one in 2**bits bytes."""
    return np.flatnonzero((gear_hashes(data) >> np.uint32(16)) & np.uint32((1 << bits) - 1) == 0) + 1


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` neighbouring values."""
    if len(values) < size:
        return values[:0]
    out, width = values, 1
    while width * 2 <= size:
        out = np.minimum(out[:-width], out[width:])
        width *= 2
    return out if width == size else np.minimum(out[: len(values) - size + 1], out[size - width :])


def local_limits(data: np.ndarray, least: int) -> np.ndarray:
    """Chunk limits at least ``least`` bytes apart: where the hash is the lowest within that distance.

    Only the bytes near a limit decide on it, so two texts agree on the limits
    of a shared passage but for its first ``REACH + least`` and last ``least`` bytes.
    Of equal hashes side by side the first one counts.
    """
    h = gear_hashes(data)
    near = sliding_min(h, least)
    if len(h) < REACH + 2 * least:
        return np.zeros(0, np.int64)
    at = np.arange(REACH + least - 1, len(h) - least)
    found = (h[at] < near[at - least]) & (h[at] <= near[at + 1])
    return at[found] + 1
