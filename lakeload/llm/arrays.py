"""Arrow text columns as flat byte arrays, for vectorised work inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column in a row, and where each text begins and ends.

    A null counts as an empty text.
    """
    if texts.null_count:
        texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.binary()) -> pa.Array:
    """The inverse of :func:`flat_bytes`."""
    return pa.Array.from_buffers(kind, len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def blocks(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``size`` bytes; a longer text is a range of its own."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield low, high
        low = high


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after it; ASCII white space and text ends part words."""
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.empty(len(data) + 1, bool)
    edge[0], edge[-1] = len(data) > 0 and inside[0], len(data) > 0 and inside[-1]
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    bounds = offsets[1:-1]
    bounds = np.unique(bounds[(bounds > 0) & (bounds < len(data))])
    both = bounds[inside[bounds] & inside[bounds - 1]]  # two texts meet without white space
    edges = np.flatnonzero(edge)
    if len(both):
        edges = np.sort(np.concatenate([edges, both, both]))
    return edges[::2], edges[1::2]


_WEIGHTS = np.random.default_rng(20).integers(1, 2**63, 1 << 12, dtype=np.uint64) | np.uint64(1)


def word_hashes(data: np.ndarray, first: np.ndarray, after: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word ``data[first:after]``."""
    if not len(first):
        return np.empty(0, np.uint64)
    length = after - first
    base = np.zeros(len(data) + 1, np.int64)
    base[first] = np.diff(first, prepend=0)
    place = np.arange(len(data)) - np.cumsum(base[:-1])
    turn = (place >> 12).astype(np.uint64)
    values = (data.astype(np.uint64) + np.uint64(1) + (turn << np.uint64(9))) * _WEIGHTS[place & 4095]
    values[(data == 32) | ((data >= 9) & (data <= 13))] = 0
    return mix(np.add.reduceat(values, first) + length.astype(np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits (a one-to-one map)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))
