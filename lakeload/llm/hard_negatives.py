"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Candidates lie in Parquet blocks, ordered by label and then along a Hilbert curve, so that a
block holds vectors that are close to each other.  A zone map keeps the labels and the least
and greatest value of every dimension of a block.  Interval arithmetic on it bounds the scores
that an anchor can have with a block; only blocks that may hold one of its answers are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.session import fresh_dir

BLOCK_BITS = 14  # a block holds up to 2 ** 14 rows
#: Zones that a task compares with as many anchors at a time.
ZONE_ROWS = 512
_CURVE_BITS = 4
_ASKED = 256

_ROW = "vec_id long, label long, vector array<long>"
_REQUEST = f"{_ROW}, positives array<struct<vec_id: long, score: long>>"
_FOUND = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()),
                    ("vec_id", pa.int64()), ("score", pa.int64())])
_FOUND_DDL = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def whole_numbers(vector: str, scale: int) -> Column:
    """Components times ``scale``, rounded down; null if any of them is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each grid cell (row) on the Hilbert curve, as bytes in sorting order.

    Walks down the levels of the grid; at each, the turns and reflections that lead into the
    cell's half of every dimension are undone in the levels below.
    """
    axes = cells.astype(np.uint32).T.copy()
    for level in reversed(range(1, bits)):
        below = np.uint32((1 << level) - 1)
        for axis in axes:
            upper = (axis >> np.uint32(level)) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & below).astype(np.uint32)
            axes[0] ^= np.where(upper, below, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros_like(axes[0])
    for level in range(1, bits):
        turned ^= np.where((axes[-1] >> np.uint32(level)) & 1 == 1, np.uint32((1 << level) - 1), np.uint32(0))
    axes ^= turned
    steps = np.stack([(axes >> np.uint32(level)) & 1 for level in reversed(range(bits))])
    return np.packbits(steps.reshape(-1, axes.shape[1]).T.astype(bool), axis=1)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _on_curve(least: int, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                share = (_matrix(batch.column(2)) - float(least)) / (float(most) - float(least) + 1)
                keys = hilbert_keys((share * (1 << _CURVE_BITS)).astype(np.uint32), _CURVE_BITS)
                place = pa.array([k.tobytes() for k in keys], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, place], names=["vec_id", "label", "vector", "curve"])
    return run


def _zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bounds of each run of rows of one block; a block may come as several runs."""
    for batch in batches:
        if not batch.num_rows:
            continue
        block, label, values = batch.column(0).to_numpy(), batch.column(2).to_numpy(), _matrix(batch.column(3))
        first = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
        offsets = pa.array(np.arange(len(first) + 1, dtype=np.int32) * values.shape[1])
        low, high = (pa.ListArray.from_arrays(offsets, pa.array(f.reduceat(values, first).ravel()))
                     for f in (np.minimum, np.maximum))
        yield pa.RecordBatch.from_arrays(
            [pa.array(block[first]), pa.array(np.diff(np.append(first, len(block)))), pa.array(np.minimum.reduceat(label, first)),
             pa.array(np.maximum.reduceat(label, first)), low, high],
            names=["block", "n", "low_label", "high_label", "low", "high"])


def _meet(held: DataFrame, asked: DataFrame, prepare: Callable, answer: Callable, schema: str) -> DataFrame:
    """Rows of ``asked`` with all rows of ``held`` that have their ``key``.

    Those held arrive first and are prepared once; the others stream past them, so a key may be
    asked for any number of times.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, ready = None, [], None
        for batch in batches:
            key = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                if low == high:
                    continue
                if key[low] != current:
                    current, parts, ready = key[low], [], None
                one, other = (batch.column(i)[low:high].drop_null() for i in (1, 2))
                if len(one):
                    parts.append(pa.RecordBatch.from_struct_array(one))
                if len(other) and parts:
                    ready = ready or prepare(pa.Table.from_batches(parts).combine_chunks().to_batches()[0])
                    for at in range(0, len(other), _ASKED):
                        yield from answer(ready, pa.RecordBatch.from_struct_array(other[at:at + _ASKED]))

    def packed(table: DataFrame, name: str) -> DataFrame:
        return table.select("key", F.struct(*[c for c in table.columns if c != "key"]).alias(name))

    return (packed(held, "held").unionByName(packed(asked, "asked"), allowMissingColumns=True)
            .repartition("key").sortWithinPartitions("key", F.isnull("held")).mapInArrow(run, schema))


def _windows(requests: pa.RecordBatch, least: int, most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For the first, second, ... positive of each request: its row, id and score, and the scores wanted."""
    lists = requests.column("positives")
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    ids, scores = (lists.flatten().field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    starts = np.cumsum(sizes) - sizes
    for nth in range(int(sizes.max(initial=0))):
        row = np.flatnonzero(sizes > nth)
        score = scores[starts[row] + nth]
        hundreds, rest = score // 100, score % 100  # apart, so that no product overflows
        yield row, ids[starts[row] + nth], score, hundreds * least - (-least * rest // 100), hundreds * most + most * rest // 100


def _choose(count: int, least: int, most: int, same: bool) -> tuple[Callable, Callable]:
    """Picks the blocks that may hold one of the first ``count`` rows wanted by a request."""
    def prepare(zones: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        return (*(zones.column(c).to_numpy() for c in ("block", "n", "low_label", "high_label")),
                *(_matrix(zones.column(c)).astype(float) for c in ("low", "high")))

    def answer(zones: tuple[np.ndarray, ...], requests: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        block, n, low_label, high_label, low, high = zones
        vectors, label = _matrix(requests.column("vector")).astype(float), requests.column("label").to_numpy()[:, None]
        up, down = np.maximum(vectors, 0), np.maximum(-vectors, 0)
        slack = 1e-12 * (np.abs(vectors) @ np.maximum(np.abs(low), np.abs(high)).T)  # for rounding
        upper, lower = up @ high.T - down @ low.T + slack, up @ low.T - down @ high.T - slack
        all_same, some_same = (low_label == label) & (high_label == label), (low_label <= label) & (label <= high_label)
        may, must = (some_same, all_same) if same else (~all_same, ~some_same)
        must &= n > count  # one of them may be the anchor itself
        if same:
            wanted = [(np.arange(len(vectors)), None, None, np.full(len(vectors), -np.inf), np.full(len(vectors), np.inf))]
        else:
            wanted = _windows(requests, least, most)
        visit = np.zeros(upper.shape, bool)
        for row, _, _, bottom, top in wanted:
            bottom, top, high_score, low_score = bottom[:, None], top[:, None], upper[row], lower[row]
            # Zones that surely hold enough answers make those of lower scores needless.
            sure = np.where(must[row] & (low_score >= bottom) & (high_score <= top), low_score, -np.inf)
            enough = np.maximum(bottom, sure.max(axis=1, keepdims=True, initial=-np.inf))
            visit[row] |= may[row] & (high_score >= enough) & (low_score <= top)
        row, zone = np.nonzero(visit)
        pairs = np.unique(np.stack([row, block[zone]]), axis=1)
        chosen = requests.take(pa.array(pairs[0]))
        yield pa.RecordBatch.from_arrays([pa.array(pairs[1]), *chosen.columns], names=["key", *chosen.schema.names])

    return prepare, answer


def _first(scores: np.ndarray, fits: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest fitting scores of each row, ties by smaller id."""
    lowest = -np.inf if scores.dtype.kind == "f" else np.iinfo(np.int64).min
    scores = np.where(fits, scores, lowest)
    if len(ids) > count:
        fits = fits & (scores >= np.partition(scores, len(ids) - count, axis=1)[:, len(ids) - count, None])
    row, at = np.nonzero(fits)
    order = np.lexsort((ids[at], -scores[row, at], row))
    row, at = row[order], at[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[keep], at[keep]


def _search(count: int, least: int, most: int, same: bool) -> tuple[Callable, Callable]:
    """Finds the first ``count`` rows of a block that each request wants."""
    def prepare(rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        return rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("vector"))

    def answer(block: tuple[np.ndarray, ...], requests: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, labels, values = block
        anchor, vectors = requests.column("vec_id").to_numpy(), _matrix(requests.column("vector"))
        if np.abs(values, dtype=float).max() * np.abs(vectors, dtype=float).max() * values.shape[1] < 2 ** 53:
            scores = vectors.astype(float) @ values.T.astype(float)  # exact, since no sum needs more bits
        else:
            scores = vectors @ values.T
        alike = requests.column("label").to_numpy()[:, None] == labels
        if same:
            row, at = _first(scores, alike & (anchor[:, None] != ids), ids, count)
            none = pa.nulls(len(row), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(anchor[row]), none, none, pa.array(ids[at]),
                                              pa.array(scores[row, at].astype(np.int64))], schema=_FOUND)
            return
        for asked, positive, reached, bottom, top in _windows(requests, least, most):
            part = scores[asked]
            row, at = _first(part, ~alike[asked] & (part >= bottom[:, None]) & (part <= top[:, None]), ids, count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (anchor[asked[row]], positive[row], reached[row], ids[at],
                                       part[row, at].astype(np.int64))], schema=_FOUND)

    return prepare, answer


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   least: int = 80, most: int = 100, block_bits: int = BLOCK_BITS, zone_rows: int = ZONE_ROWS) -> DataFrame:
    """The best negatives of each anchor, one list for each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (whole numbers, all of one length, see
    :func:`whole_numbers`); ``anchors`` is a condition on its rows.  A score is the inner product
    with the anchor and must fit in 64 bits; higher ones come first, ties by smaller id.  An
    anchor's positives are its first rows of the same label.  The negatives of a positive are
    the first rows of other labels that score between ``least`` and ``most`` percent of it.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.  Rows with a null in any of the three columns take no part.  An id counts
    once: of rows that share it, the one with the smallest label, then vector.  A positive without
    such negatives has no row.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(
                F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector")).alias("row"))
            .filter("vec_id IS NOT NULL AND row.label IS NOT NULL AND row.vector IS NOT NULL")
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector"))
    least_value, most_value = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    if least_value is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    path, zone_path = fresh_dir(spark, "candidate-blocks"), fresh_dir(spark, "zone-map")
    order = ["label", "curve", "vec_id"]
    (rows.mapInArrow(_on_curve(least_value, most_value), f"{_ROW}, curve binary")
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .select(F.shiftright(F.monotonically_increasing_id(), block_bits).alias("block"), "vec_id", "label", "vector")
     .write.parquet(path))
    blocks = spark.read.parquet(path)
    blocks.mapInArrow(_zones, "block long, n long, low_label long, high_label long, low array<long>, high array<long>"
                      ).write.parquet(zone_path)
    zones = spark.read.parquet(zone_path)
    asked = blocks.filter(anchors).drop("block")
    parts, slices = zones.count() // zone_rows + 1, asked.count() // zone_rows + 1

    def answers(requests: DataFrame, count: int, same: bool) -> DataFrame:
        part, piece = F.pmod(F.xxhash64("block"), F.lit(parts)), F.pmod(F.xxhash64("vec_id"), F.lit(slices))
        held = zones.withColumn("key", F.explode(F.transform(F.sequence(F.lit(0), F.lit(slices - 1)), lambda i: i * parts + part)))
        sent = requests.withColumn("key", F.explode(F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: piece * parts + i)))
        chosen = _meet(held, sent, *_choose(count, least, most, same), f"key long, {_REQUEST}")
        return _meet(blocks.withColumnRenamed("block", "key"), chosen, *_search(count, least, most, same), _FOUND_DDL)

    def ranked(found: DataFrame, count: int, *keys: str) -> DataFrame:
        place = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= count)

    no_positives = F.lit(None).cast("array<struct<vec_id: long, score: long>>")
    best = (ranked(answers(asked.withColumn("positives", no_positives), positives, True), positives, "anchor_id")
            .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")))
    found = answers(asked.join(best, "vec_id").select("vec_id", "label", "vector", "positives"), negatives, False)
    return ranked(found, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
