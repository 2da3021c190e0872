"""Suffix arrays over numpy symbols, and walks over pieces in runs of whole anchors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lakeload.llm.arrays import flat_bytes


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffix starts in the order of their first ``depth`` symbols, at least.

    Larsson-Sadakane refinement: suffixes are sorted by a packed prefix, then each round
    doubles the sorted prefix, re-sorting only groups that are still tied.
    """
    n = len(symbols)
    if not n:
        return np.empty(0, np.int64)
    bits = max(1, (int(symbols.max()) + 1).bit_length())
    sorted_to = max(1, 63 // bits)
    packed = np.zeros(n, np.uint64)
    padded = np.concatenate([symbols.astype(np.uint64) + np.uint64(1), np.zeros(sorted_to, np.uint64)])
    for i in range(sorted_to):
        packed = (packed << np.uint64(bits)) | padded[i:i + n]
    order = np.argsort(packed)
    values = packed[order]
    head = np.concatenate([[True], values[1:] != values[:-1]])
    group = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    rank = np.zeros(n + 1, np.int64)  # a suffix past the end ranks first
    rank[order] = group + 1
    slots = np.flatnonzero(~(head & np.append(head[1:], True)))
    while sorted_to < depth and len(slots):
        own = order[slots]
        keys = (rank[own] << 32) | rank[np.minimum(own + sorted_to, n)]
        by = np.argsort(keys)
        keys, own = keys[by], own[by]
        order[slots] = own
        head = np.concatenate([[True], keys[1:] != keys[:-1]])
        start = np.maximum.accumulate(np.where(head, slots, 0))
        rank[own] = start + 1
        slots = slots[~(head & np.append(head[1:], True))]
        sorted_to *= 2
    return order


def long_common_prefixes(data: np.ndarray, order: np.ndarray, lanes: np.ndarray, lengths: np.ndarray,
                         cap: int) -> np.ndarray:
    """Common prefix, up to ``cap`` bytes, of suffixes with their predecessor in ``order``.

    ``order`` holds the suffixes of the lanes (``lengths`` suffixes from each start).  Kasai's
    walk: going from one suffix to the next in text order, the common prefix shrinks by one
    byte at most, unless the predecessor ended its lane.  All lanes walk in step, eight bytes
    at a time.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(cap + 8, np.uint8)])
    eight = np.zeros(n + cap, np.uint64)
    for i in range(8):
        eight |= padded[i:i + n + cap].astype(np.uint64) << np.uint64(8 * i)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    common = np.zeros(n, np.int64)
    at, end = lanes[lengths > 0], (lanes + lengths)[lengths > 0]
    ends_lane = np.zeros(n, bool)
    ends_lane[end - 1] = True
    h = np.zeros(len(at), np.int64)
    while len(at):
        other = before[at]
        differ = eight[at + h] ^ eight[np.maximum(other, 0) + h]
        lowest = differ & (~differ + np.uint64(1))
        h = h + np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)) >> 3)
        h = np.minimum(np.where(other < 0, 0, h), np.minimum(cap, n - np.maximum(at, other)))
        done = (differ != 0) | (other < 0) | (h >= np.minimum(cap, n - np.maximum(at, other)))
        common[at[done]] = h[done]
        at = at + done
        h = np.where(done, np.where(ends_lane[other], 0, np.maximum(h - 1, 0)), h)
        live = at < end
        if not live.all():
            at, end, h = at[live], end[live], h[live]
    return common


@dataclass
class Shard:
    """Pieces of one or more anchors: their rows and their bytes, one after another."""

    doc_id: np.ndarray
    start: np.ndarray
    settled: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[Shard]]:
    """Groups of shards that hold all pieces of their anchors, from rows sorted by anchor.

    A shard takes whole anchors up to ``size`` bytes.  An anchor with more different pieces
    than that comes as several shards in one list; other lists have one shard.
    """
    waiting: list[pa.RecordBatch] = []
    held: list[Shard] = []
    held_key, total = None, 0

    def shard(rows: pa.Table) -> Shard:
        rows = rows.combine_chunks()
        column = {c: rows.column(c).chunk(0) for c in rows.column_names}
        data, offsets = flat_bytes(column["piece"])
        return Shard(*(column[c].to_numpy(zero_copy_only=False) for c in ("doc_id", "start", "settled")),
                     data, offsets)

    for batch in batches:
        for low in range(0, batch.num_rows, 4096):
            part = batch.slice(low, 4096)
            waiting.append(part)
            total += int(np.diff(flat_bytes(part.column(4))[1]).sum())
            if total < size:
                continue
            rows = pa.Table.from_batches(waiting)
            keys = rows.column("key").to_numpy()
            if held and keys[0] != held_key:
                yield held
                held = []
            cut = int(np.searchsorted(keys, keys[-1]))
            if keys[0] == keys[-1]:
                held.append(shard(rows))
                held_key, waiting, total = keys[0], [], 0
                continue
            if held:
                first = int(np.searchsorted(keys, held_key, "right"))
                yield [*held, shard(rows.slice(0, first))]
                held = []
                rows, cut = rows.slice(first), cut - first
            if cut:
                yield [shard(rows.slice(0, cut))]
            waiting = rows.slice(cut).to_batches()
            total = sum(int(np.diff(flat_bytes(b.column(4))[1]).sum()) for b in waiting)
    if waiting and total >= 0:
        rows = pa.Table.from_batches(waiting)
        first = int(np.searchsorted(rows.column("key").to_numpy(), held_key, "right")) if held else 0
        if first:
            held.append(shard(rows.slice(0, first)))
        if held:
            yield held
        if first < rows.num_rows:
            yield [shard(rows.slice(first))]
    elif held:
        yield held
