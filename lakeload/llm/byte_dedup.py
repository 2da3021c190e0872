"""Removal of long byte strings that occur earlier in a corpus, found with suffix arrays.

Pieces that share an anchor (see :mod:`lakeload.llm.passages`) form shards.  A shard's
suffix array puts equal strings next to each other, and the common prefixes of neighbours
tell which of them agree on ``width`` bytes.  The earliest string of each class stays.  An
anchor too large for one shard is cut into several in document order; each hands its sorted
strings on, and the next finds its own among them by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.arrays import mix
from lakeload.llm.passages import CROWD, Windows, grams, pieces_by_anchor, placed, shared_pieces, without_ranges
from lakeload.llm.rows import numbered
from lakeload.llm.suffixes import Shard, long_common_prefixes, shards, suffix_array

SHARD_BYTES = 2 << 20
_SPANS = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])


def later_strings(shard: Shard, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For a shard in document order: string starts, and whether the string began earlier."""
    order = suffix_array(shard.data, len(shard.data))  # the walk below needs the full order
    lengths = np.maximum(np.diff(shard.offsets) - width + 1, 0)
    # Neighbours must be strings that fit their piece, so that a class has no gaps.
    fits = np.zeros(len(shard.data), bool)
    for_each = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.arange(len(for_each)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + shard.offsets[for_each]
    fits[starts] = True
    order = order[fits[order]]
    common = long_common_prefixes(shard.data, order, shard.offsets[:-1], lengths, width)
    heads = np.flatnonzero(common[order] < width)
    earliest = np.minimum.reduceat(order, heads) if len(order) else order
    later = np.ones(len(shard.data), bool)
    later[earliest] = False
    return starts, later[starts]


def _spans(shard: Shard, starts: np.ndarray, width: int) -> pa.RecordBatch:
    row = np.searchsorted(shard.offsets, starts, "right") - 1
    new = np.concatenate([[True], (np.diff(starts) != 1) | (row[1:] != row[:-1])]) if len(starts) else np.empty(0, bool)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[:len(first)] - 1
    row, shift = row[first], shard.start[row[first]] - shard.offsets[row[first]]
    return pa.RecordBatch.from_arrays(
        [pa.array(shard.doc_id[row]), pa.array((starts[first] + shift).astype(np.int32)),
         pa.array((starts[last] + width + shift).astype(np.int32))], schema=_SPANS)


def _search(width: int, shard_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in shards(batches, shard_bytes):
            seen = np.empty(0, np.uint64)
            for shard in group:
                starts, later = later_strings(shard, width)
                if len(group) > 1:
                    strings = grams(mix(shard.data.astype(np.uint64) + np.uint64(1)), (width,))[0][starts]
                    if len(seen):
                        place = np.minimum(np.searchsorted(seen, strings), len(seen) - 1)
                        later = later | (seen[place] == strings)
                    seen = np.union1d(seen, strings[~later])
                yield _spans(shard, starts[later], width)
    return run


def repeated_string_spans(docs: DataFrame, width: int = 100, gram: int = 32,
                          shard_bytes: int = SHARD_BYTES, crowd: int = CROWD, order: str = "doc_id") -> DataFrame:
    """Byte ranges (``doc_id``, ``start``, ``end``) covered by strings that also start earlier.

    Earlier means in a document with a smaller value in the column ``order`` (then a smaller
    id), or further left in the same one.  Strings are ``width`` bytes of one document, and
    overlapping ones count.  Ranges may overlap.
    """
    docs = placed(docs, order)
    settled, near = shared_pieces(docs, Windows("byte", width, gram), crowd)
    found = (pieces_by_anchor(docs, near)
             .mapInArrow(_search(width, shard_bytes), "doc_id long, start int, end int"))
    return settled.unionByName(found)


def drop_repeated_strings(docs: DataFrame, width: int = 100) -> DataFrame:
    """Documents as UTF-8 bytes without strings that occur earlier.

    Returns ``doc_id``, ``kept`` (binary, since a cut may fall inside a character),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (runs of removed bytes).  A null or empty text
    gives no bytes.  Each row is judged by its own text: of rows that share an id, those read
    first come first, and rows without an id come after all others.  A row delivered again,
    equal in all columns, is left out.
    """
    rows = numbered(docs)
    texts = rows.select(F.col("number").alias("doc_id"), "row.text", F.col("row.doc_id").cast("long").alias("place"))
    # Both steps read the same columns of ``texts``, so that Spark shuffles them once.
    kept = without_ranges(texts, repeated_string_spans(texts, width, order="place"), "byte", "place")
    return kept.select(F.col("place").alias("doc_id"), "kept", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans")
