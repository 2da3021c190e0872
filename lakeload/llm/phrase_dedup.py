"""Removal of phrases that a corpus repeats, found with compressed full-text indexes.

Pieces that share an anchor (see :mod:`lakeload.llm.passages`) form shards.  Each shard
gets an FM-index: the Burrows-Wheeler transform of its words in a wavelet matrix.  The
pieces then stream through it by backward search, which gives for each end the longest
phrase that occurs twice; phrases of ``width`` words or more are reported and removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.arrays import word_hashes, word_starts
from lakeload.llm.passages import CROWD, Windows, pieces_by_anchor, shared_pieces, without_ranges
from lakeload.llm.rows import numbered
from lakeload.llm.suffixes import Shard, shards, suffix_array

SHARD_BYTES = 4 << 20
_SPANS = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])


class FmIndex:
    """Counts occurrences of symbol strings, extended one symbol at a time to the left.

    ``symbols`` are dense codes from 1; 0 parts texts.  Strings of up to ``depth`` symbols
    are counted exactly.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        self.size = len(symbols)
        last = symbols[suffix_array(symbols, depth) - 1]
        counts = np.bincount(symbols, minlength=1)
        self.before = np.concatenate([[0], np.cumsum(counts)[:-1]])
        self.levels = []
        for bit in reversed(range(max(1, int(len(counts) - 1).bit_length()))):
            ones = ((last >> bit) & 1).astype(bool)
            filled = np.concatenate([ones, np.zeros(64 - len(ones) % 64, bool)])
            words = np.packbits(filled, bitorder="little").view(np.uint64)
            ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]]).astype(np.int32)
            self.levels.append((bit, words, ranks, int(len(ones) - ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])
        codes = np.arange(len(counts))
        self.before = self.before - self._map(codes, np.zeros(len(codes), np.int64))

    def _map(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, words, ranks, zeros in self.levels:
            block = at >> 6
            low = words[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = ranks[block] + np.bitwise_count(low)
            at = np.where((codes >> bit) & 1, zeros + ones, at - ones)
        return at

    def extend(self, codes: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of each string with its symbol put in front."""
        both = self._map(np.concatenate([codes, codes]), np.concatenate([low, high]))
        first = self.before[codes]
        return first + both[:len(codes)], first + both[len(codes):]


def repeated_phrases(indexes: list[FmIndex], codes: list[np.ndarray], begin: np.ndarray, end: np.ndarray,
                     width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal phrases of at least ``width`` symbols that the indexes together hold twice or more.

    Lane ``i`` reads symbols ``begin[i]:end[i]`` from right to left.  ``codes`` has the text
    in each index's own codes (-1: not in it).  Returns lane, first and after-last symbol.
    """
    lane, first, stop = np.arange(len(begin)), begin, end.copy()
    found: list[tuple[np.ndarray, ...]] = []
    low = np.zeros((len(indexes), len(lane)), np.int64)
    high = np.repeat([[x.size] for x in indexes], len(lane), axis=1).reshape(low.shape)
    at = stop.copy()
    keep = stop - first >= width
    lane, first, stop, at, low, high = lane[keep], first[keep], stop[keep], at[keep], low[:, keep], high[:, keep]
    while len(lane):
        more = at > first
        next_low, next_high = np.zeros_like(low), np.zeros_like(high)
        for i, index in enumerate(indexes):
            symbol = codes[i][np.maximum(at - 1, 0)]
            next_low[i], next_high[i] = index.extend(np.maximum(symbol, 0), low[i], high[i])
            next_high[i] = np.where(symbol < 0, next_low[i], next_high[i])
        grows = more & ((next_high - next_low).sum(axis=0) >= 2)
        at = at - grows
        low, high = np.where(grows, next_low, low), np.where(grows, next_high, high)
        ended = np.flatnonzero(~grows)
        if not len(ended):
            continue
        full = ended[stop[ended] - at[ended] >= width]
        found.append((lane[full], at[full], stop[full]))
        # The next phrase ends earlier, and after a full one it must begin further left.
        stop[ended] = np.minimum(stop[ended] - 1, np.where(stop[ended] - at[ended] >= width,
                                                           at[ended] - 1 + width, stop[ended]))
        at[ended] = stop[ended]
        low[:, ended] = 0
        high[:, ended] = np.array([[x.size] for x in indexes])
        live = stop - first >= width
        if not live.all():
            lane, first, stop, at, low, high = lane[live], first[live], stop[live], at[live], low[:, live], high[:, live]
    if not found:
        return tuple(np.empty(0, np.int64) for _ in range(3))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _search(width: int, shard_bytes: int):
    def indexed(shard: Shard) -> tuple[FmIndex, np.ndarray, tuple[np.ndarray, ...]]:
        first, after = word_starts(shard.data, shard.offsets)
        words, codes = np.unique(word_hashes(shard.data, first, after), return_inverse=True)
        bounds = np.searchsorted(first, shard.offsets)
        parted = np.insert(codes + 1, bounds[1:], 0)
        return FmIndex(parted, width), words, (first, after, bounds, codes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in shards(batches, shard_bytes):
            built = [indexed(s) for s in group]
            indexes = [b[0] for b in built]
            for shard, (_, own, (first, after, bounds, codes)) in zip(group, built, strict=True):
                coded = []
                for _, words, _ in built:
                    place = np.minimum(np.searchsorted(words, own), max(len(words) - 1, 0))
                    coded.append(np.where(words[place] == own, place + 1, -1)[codes])
                asked = np.flatnonzero(~shard.settled.astype(bool))
                lane, low, high = repeated_phrases(indexes, coded, bounds[asked], bounds[asked + 1], width)
                row = asked[lane]
                shift = shard.start[row] - shard.offsets[row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.doc_id[row]), pa.array((first[low] + shift).astype(np.int32)),
                     pa.array((after[high - 1] + shift).astype(np.int32))], schema=_SPANS)
    return run


def repeated_phrase_spans(docs: DataFrame, width: int = 35, gram: int = 8,
                          shard_bytes: int = SHARD_BYTES, crowd: int = CROWD) -> DataFrame:
    """Byte ranges (``doc_id``, ``start``, ``end``) of ``docs`` covered by repeated phrases.

    A phrase is ``width`` consecutive words of one document; it is repeated if the same words
    start anywhere else, in that document or another.  Ranges may overlap.
    """
    docs = docs.select("doc_id", "text")
    settled, near = shared_pieces(docs, Windows("word", width, gram), crowd)
    found = (pieces_by_anchor(docs, near)
             .mapInArrow(_search(width, shard_bytes), "doc_id long, start int, end int"))
    return settled.unionByName(found)


def drop_repeated_phrases(docs: DataFrame, width: int = 35) -> DataFrame:
    """``docs`` with each ``text`` less its repeated phrases, and ``n_words`` and ``n_removed``.

    Every occurrence goes, the first one too.  White space between the words that stay is
    kept as it is.  A null or empty text gives an empty one with no words.  Each row is judged
    by its own text, also without an id or with one that other rows have; a row delivered
    again, equal in all columns, is left out.  All other columns of ``docs`` stay, save those
    named like the two counts.
    """
    rows = numbered(docs)
    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    texts = rows.select(F.col("number").alias("doc_id"), "row.text", F.struct(
        F.lit(0).alias("_"), *[F.col("row").getField(c).alias(f"c{i}") for i, c in enumerate(others)]).alias("others"))
    kept = without_ranges(texts, repeated_phrase_spans(texts, width), "word", "others")
    back = {c: F.col("others").getField(f"c{i}") for i, c in enumerate(others)} | {"text": F.col("kept").cast("string")}
    return kept.select(*[back[c].alias(c) for c in docs.columns if c in back], F.col("n_units").alias("n_words"), "n_removed")
