"""Finding passages that a corpus repeats, without comparing documents pairwise.

Each window of ``width`` units (words or bytes) is assigned an anchor: the short gram
inside it with the smallest hash.  Equal windows have equal anchors, so neighbouring
windows with one anchor travel as one *piece*, and only pieces that share an anchor can
share a window.  One shuffle on the anchor then tells

* pieces whose anchor nobody else has (most text): dropped,
* pieces that occur again as a whole: settled at once, without their text,
* different pieces around one anchor: their text goes to the caller's index.

Copies within one task's batch are settled before the shuffle, so a passage that a third
of all documents share sends one row per batch.  Pieces are byte ranges of their document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.arrays import binary_array, blocks, flat_bytes, mix, word_hashes, word_starts
from lakeload.session import fresh_dir

_BLOCK = 1 << 18
_INDEX_BITS = np.uint64((1 << 24) - 1)


@dataclass(frozen=True)
class Windows:
    """What counts as a repeated passage: ``width`` units in a row; anchors are ``gram`` units long."""

    unit: str  # "word" or "byte"
    width: int
    gram: int


def grams(units: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """Hashes of the grams of each size starting at each unit, by repeated doubling."""
    power, size, found = units, 1, dict.fromkeys(sizes)
    done = dict.fromkeys(sizes, 0)
    while size <= max(sizes):
        for s in sizes:
            if s & size:
                if found[s] is None:
                    found[s] = power
                else:
                    left, right = found[s], power[done[s]:]
                    n = min(len(left), len(right))
                    found[s] = _join(left[:n], right[:n])
                done[s] += size
        if len(power) <= size:
            power = power[:0]
        else:
            power = _join(power[:-size], power[size:])
        size *= 2
    return [found[s] for s in sizes]


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    h = (left ^ (left >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return (h ^ (h >> np.uint64(32))) + right * np.uint64(0xD6E8FEB86659FD93)


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    step = 1
    while step * 2 <= size:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = size - step
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _pieces(units: np.ndarray, ends: np.ndarray, w: Windows) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, first and last window start of each piece.

    ``ends`` holds, for each unit, where its text ends; windows never cross that.
    """
    out = []
    for low in range(0, max(0, len(units) - w.width + 1), 1 << 20):
        part = units[low:low + (1 << 20) + w.width - 1]
        gram, whole = grams(part, (w.gram, w.width))
        gram = mix(gram)
        packed = (gram & ~_INDEX_BITS) | np.arange(len(gram), dtype=np.uint64)
        best = _sliding_min(packed, w.width - w.gram + 1)
        starts = np.flatnonzero(np.arange(low, low + len(best)) + w.width <= ends[low:low + len(best)])
        if not len(starts):
            continue
        at = (best[starts] & _INDEX_BITS).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (np.diff(starts) != 1)]))
        first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
        content = mix(_join(whole[first], whole[last]) + (last - first).astype(np.uint64))
        out.append((gram[at[new]] >> np.uint64(8), content >> np.uint64(16), first + low, last + low))
    if not out:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


_FOUND = pa.schema([("key", pa.int64()), ("piece", pa.int64()), ("doc_id", pa.int64()),
                    ("start", pa.int32()), ("end", pa.int32()), ("copies", pa.int32())])
_PLACE = pa.field("place", pa.int64())


def _find(w: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            data, offsets = flat_bytes(batch.column(1))
            parts = []
            for low, high in blocks(offsets, _BLOCK):
                own, cut = data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
                begins, after, units, bounds = _units(own, cut, w.unit)
                ends = np.repeat(bounds[1:], np.diff(bounds))
                key, content, first, last = _pieces(units, ends, w)
                row = np.searchsorted(bounds, first, "right") - 1
                start, end = begins[first], after[last + w.width - 1]
                place = [_known(p)[low + row] for p in batch.columns[2:]]
                parts.append((key, content, ids[low + row], start - cut[row], end - cut[row], *place))
            if parts:
                yield from _counted(*(np.concatenate(x) for x in zip(*parts, strict=True)))
    return run


def _known(place: pa.Array) -> np.ndarray:
    """Places as numbers; a missing one comes after all others."""
    return place.fill_null((1 << 63) - 1).to_numpy()


def _counted(key, content, doc, start, end, *place) -> Iterator[pa.RecordBatch]:
    """Rows of one batch, its first row of each content with the number of its copies, others with 0."""
    order = np.lexsort((start, doc, *place, content, key))
    key, content, doc, start, end, *place = (x[order] for x in (key, content, doc, start, end, *place))
    same = (key[1:] == key[:-1]) & (content[1:] == content[:-1])
    own = np.concatenate([[True], ~(same & (doc[1:] == doc[:-1]) & (start[1:] == start[:-1]))])[:len(key)]
    lead = np.flatnonzero(np.concatenate([[True], ~same])[:len(key)])
    copies = np.zeros(len(key), np.int32)
    if len(key):
        copies[lead] = np.add.reduceat(own.astype(np.int32), lead)
    columns = [x[own] for x in (key.astype(np.int64), content.astype(np.int64), doc,
                                start.astype(np.int32), end.astype(np.int32), copies, *place)]
    schema = _FOUND.append(_PLACE) if place else _FOUND
    for at in range(0, len(columns[0]), 1 << 17):
        yield pa.RecordBatch.from_arrays([pa.array(c[at:at + (1 << 17)]) for c in columns], schema=schema)


#: More different pieces than this around one anchor are compared window by window instead.
CROWD = 200_000
_FOUND_DDL = "key long, piece long, doc_id long, start int, end int, copies int"


def _found(texts: DataFrame, find: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    return texts.mapInArrow(find, _FOUND_DDL + (", place long" if "place" in texts.columns else ""))


def _judged(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges that copies within a batch settle, and every other row with what all batches say of it.

    A place that several batches report, as rows repeating an id make it, is one occurrence:
    ``lead`` marks one row of the earliest place, and ``again`` is set if there is another place.
    Where documents have a ``place``, the earliest occurrence is not settled.
    """
    keep_first = "place" in found.columns
    near = found.filter("copies = 0" if keep_first else "copies <> 1").select("doc_id", "start", "end")
    same = Window.partitionBy("key", "piece")
    places = same.orderBy(*_order(found))
    told = (found.filter("copies > 0")
            .withColumns({"nth": F.rank().over(places), "lead": F.row_number().over(places) == 1})
            .withColumn("again", F.max(F.greatest("copies", "nth")).over(same) > 1)
            .withColumn("settled", F.expr("nth > 1" if keep_first else "again")))
    return near, told


def _order(rows: DataFrame) -> list[Column]:
    return [F.asc_nulls_last(c) for c in ("place", "doc_id", "start") if c in rows.columns]


def placed(docs: DataFrame, order: str) -> DataFrame:
    """``doc_id``, ``text`` and ``place``, the column ``order`` of ``docs`` that tells which text is earlier."""
    return docs.select("doc_id", "text", F.col(order).cast("long").alias("place"))


def shared_pieces(docs: DataFrame, w: Windows, crowd: int = CROWD) -> tuple[DataFrame, DataFrame]:
    """Two tables of byte ranges of ``docs`` (``doc_id``, ``text`` and perhaps ``place``).

    The first holds pieces that occur again as a whole and are settled: every occurrence,
    or for documents with a ``place`` every one but the earliest by it.  The second
    holds one occurrence of each different piece whose anchor has several, with ``settled``
    set where the first table has it already; their windows still need comparing.  An anchor
    with over ``crowd`` different pieces would fill one task, so its windows are dealt out by
    their own content and settled in the first table.  Rows that repeat an id count as one
    document.
    """
    spark = docs.sparkSession
    near, told = _judged(_found(_texts(docs, _place(docs)).filter("doc_id IS NOT NULL"), _find(w)))
    anchor = Window.partitionBy("key")
    path = fresh_dir(spark, "shared-pieces")
    (told.withColumn("differ", F.min("piece").over(anchor) != F.max("piece").over(anchor))
     .withColumn("around", F.count_if("lead").over(anchor))
     .filter("again OR differ")
     .select("key", "doc_id", "start", "end", "settled", F.expr("differ AND lead").alias("compare"),
             (F.col("around") > crowd).alias("crowded"))
     .write.parquet(path))
    judged = spark.read.parquet(path)
    settled = judged.filter("settled").select("doc_id", "start", "end").unionByName(near)
    compare = judged.filter("compare").select("key", "doc_id", "start", "end", "settled", "crowded")
    crowded = compare.filter("crowded")
    if not crowded.isEmpty():
        near, told = _judged(_found(piece_texts(docs, crowded), _windows(w)))
        settled = settled.unionByName(near).unionByName(told.filter("settled").select("doc_id", "start", "end"))
    return settled, compare.filter("NOT crowded").drop("crowded")


def _windows(w: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every window of each piece as a row of its own, under the hash of its content."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_bytes(batch.column(4))
            first, after, units, bounds = _units(data, offsets, w.unit)
            whole = grams(units, (w.width,))[0]
            ends = np.repeat(bounds[1:], np.diff(bounds))[:len(whole)]
            at = np.flatnonzero(np.arange(len(whole)) + w.width <= ends)
            row = np.searchsorted(bounds, at, "right") - 1
            shift = batch.column(2).to_numpy()[row] - offsets[row]
            content = mix(whole[at])
            yield from _counted(content >> np.uint64(1), content & np.uint64(0xFFFFFF), batch.column(1).to_numpy()[row],
                                first[at] + shift, after[at + w.width - 1] + shift,
                                *(_known(p)[row] for p in batch.columns[5:]))
    return run


def _units(data: np.ndarray, offsets: np.ndarray, unit: str) -> tuple[np.ndarray, ...]:
    """First byte, end and hash of each word or byte, and where each text's units begin."""
    if unit == "byte":
        first = np.arange(len(data))
        return first, first + 1, mix(data.astype(np.uint64) + np.uint64(1)), offsets
    first, after = word_starts(data, offsets)
    return first, after, word_hashes(data, first, after), np.searchsorted(first, offsets)


_CUT = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()),
                  ("settled", pa.bool_()), ("piece", pa.binary())])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flat_bytes(batch.column(1))
        wanted = batch.column(2)
        row = np.repeat(np.arange(len(wanted)), np.nan_to_num(
            wanted.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
        flat = wanted.flatten()
        if not len(flat):
            continue
        start, end = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (1, 2))
        raw = data.tobytes()
        low, high = offsets[row] + start, offsets[row] + end
        pieces = pa.array([raw[a:b] for a, b in zip(low.tolist(), high.tolist(), strict=True)], pa.binary())
        ids = batch.column(0).take(pa.array(row))
        place = [p.take(pa.array(row)) for p in batch.columns[3:]]
        yield pa.RecordBatch.from_arrays([flat.field(0), ids, flat.field(1), flat.field(3), pieces, *place],
                                         schema=_CUT.append(_PLACE) if place else _CUT)


def piece_texts(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The pieces with their bytes, read from each row that has their id."""
    wanted = pieces.groupBy("doc_id").agg(
        F.collect_list(F.struct("key", "start", "end", "settled")).alias("wanted"))
    place = _place(docs)
    return (_texts(docs, place).join(wanted, "doc_id", "left").select("doc_id", "text", "wanted", *place)
            .mapInArrow(_cut, "key long, doc_id long, start int, settled boolean, piece binary"
                              + (", place long" if place else "")))


def pieces_by_anchor(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The pieces with their bytes, those of an anchor in a row, sorted by place.

    Each piece comes once, however many rows of ``docs`` have its id.
    """
    place = Window.partitionBy("key", "doc_id", "start").orderBy("piece")
    found = piece_texts(docs, pieces)
    return (found.repartition("key").withColumn("nth", F.row_number().over(place))
            .filter("nth = 1").drop("nth").sortWithinPartitions(F.asc("key"), *_order(found)))


def _place(docs: DataFrame) -> list[str]:
    return ["place"] if "place" in docs.columns else []


def _texts(docs: DataFrame, more: list[str] | None = None) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *(more or []))


def without_ranges(docs: DataFrame, ranges: DataFrame, unit: str, others: str = "") -> DataFrame:
    """Each document without the bytes that any of its ranges covers.

    Returns ``doc_id``, ``kept`` (binary), ``n_units``, ``n_removed`` (words or bytes) and
    ``n_spans`` (runs of removed bytes), and the column ``others`` of ``docs`` if one is named.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lists = batch.column(1), batch.column(2)
            _, offsets = flat_bytes(texts)
            for low, high in blocks(offsets, 4 << 20):
                kept = _remove(batch.column(0)[low:high], texts[low:high], lists[low:high], unit)
                for name, column in zip(batch.schema.names[3:], batch.columns[3:], strict=True):
                    kept = kept.append_column(name, column[low:high])
                yield kept

    gone = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("gone"))
    more = [others] if others else []
    schema = "doc_id long, kept binary, n_units long, n_removed long, n_spans long"
    return (_texts(docs, more).join(gone, "doc_id", "left").select("doc_id", "text", "gone", *more)
            .mapInArrow(run, ", ".join([schema, *(f"{c} {docs.schema[c].dataType.simpleString()}" for c in more)])))


def _remove(ids: pa.Array, texts: pa.Array, lists: pa.Array, unit: str) -> pa.RecordBatch:
    data, offsets = flat_bytes(texts)
    row = np.repeat(np.arange(len(ids)), np.nan_to_num(
        lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
    flat = lists.flatten()
    depth = np.zeros(len(data) + 1, np.int32)
    if len(flat):
        start, end = (flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        np.add.at(depth, offsets[row] + start, 1)
        np.add.at(depth, offsets[row] + end, -1)
    gone = np.cumsum(depth[:-1]) > 0
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = gone[edges]

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])

    if unit == "word":
        first, _ = word_starts(data, offsets)
        words = np.zeros(len(data), bool)
        words[first] = True
        units, removed = per_text(words), per_text(words & gone)
    else:
        units, removed = np.diff(offsets), per_text(gone)
    kept = binary_array(data[~gone], np.concatenate([[0], np.cumsum(per_text(~gone))]))
    return pa.RecordBatch.from_arrays(
        [ids, kept, pa.array(units), pa.array(removed), pa.array(per_text(begins))],
        names=["doc_id", "kept", "n_units", "n_removed", "n_spans"])
