"""Text quality scores: a Gaussian-kernel ridge classifier over document statistics.

Random Fourier features approximate the kernel, so the fit is a linear one: every task sums
its share of the normal equations, and only those sums meet.  Isotonic regression then turns
raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.arrays import blocks, flat_bytes, mix, word_hashes, word_starts

_CLASSES = np.full(256, 6)
_CLASSES[[9, 10, 11, 12, 13, 32]] = 0
_CLASSES[97:123] = 1
_CLASSES[65:91] = 2
_CLASSES[48:58] = 3
_CLASSES[[ord(c) for c in ".,;:'\"()-?"]] = 4
_CLASSES[128:] = 5


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of statistics for each text; all of it is read, and an empty text gives zeros."""
    rows, size = len(offsets) - 1, np.diff(offsets)
    text = np.repeat(np.arange(rows), size)
    shares = np.bincount(text * 7 + _CLASSES[data], minlength=rows * 7).reshape(rows, 7) / np.maximum(size, 1)[:, None]
    first, after = word_starts(data, offsets)
    of = np.searchsorted(offsets, first, "right") - 1
    words = np.bincount(of, minlength=rows)
    some = np.maximum(words, 1)
    hashes = word_hashes(data, first, after)
    told = np.sort((of.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.concatenate([[True], told[1:] != told[:-1]])[:len(told)]
    distinct = np.bincount((told[new] >> np.uint64(40)).astype(np.int64), minlength=rows)
    same = np.bincount(of[1:][(hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])], minlength=rows)
    pairs = np.sort((of[1:].astype(np.uint64) << np.uint64(40)) | (
        mix(hashes[1:] + (hashes[:-1] << np.uint64(1))) >> np.uint64(24))) if len(of) else told
    new = np.concatenate([[True], pairs[1:] != pairs[:-1]])[:len(pairs)]
    distinct_pairs = np.bincount((pairs[new] >> np.uint64(40)).astype(np.int64), minlength=rows)
    marked = np.bincount(of, _CLASSES[data[after - 1]] == 6, rows)
    loud = np.bincount(of, _CLASSES[data[np.minimum(first + 1, after - 1)]] == 2, rows)
    alone = np.bincount(of, (after - first == 1) & (_CLASSES[data[first]] == 6), rows)
    lines = np.bincount(text[data == 10], minlength=rows) + 1
    return np.column_stack([
        shares, np.log1p(size), np.log1p(words), size / some / 10, distinct / some, distinct_pairs / some, same / some,
        marked / some, loud / some, alone / some, np.log1p(words / lines)])


@dataclass(frozen=True)
class QualityModel:
    """Frozen weights: standardisation, random frequencies, ridge weights, calibration."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    boundaries: np.ndarray
    calibrated: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        return fourier(stats, self.mean, self.scale, self.frequencies, self.phases)

    def scores(self, stats: np.ndarray) -> np.ndarray:
        raw = self.features(stats) @ self.weights
        return np.clip(np.interp(raw, self.boundaries, self.calibrated) if len(self.boundaries) else raw, 0, 1)


def fourier(stats, mean, scale, frequencies, phases) -> np.ndarray:
    waves = np.cos((stats - mean) / scale @ frequencies + phases) * np.sqrt(2 / len(phases))
    return np.column_stack([waves, np.ones(len(stats))])


def undecided(size: int) -> QualityModel:
    """A model without labels to learn from: it gives every text the score 0.5."""
    stats = statistics(np.empty(0, np.uint8), np.zeros(2, np.int64)).shape[1]
    return QualityModel(np.zeros(stats), np.ones(stats), np.zeros((stats, size)), np.zeros(size),
                        np.append(np.zeros(size), 0.5), np.empty(0), np.empty(0))


def _per_text(texts: pa.Array, what) -> np.ndarray:
    data, offsets = flat_bytes(texts)
    return np.concatenate([what(statistics(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]))
                           for a, b in blocks(offsets, 2 << 20)])


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = 20_000, size: int = 384, width: float = 4.0,
          ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Fits a model to texts of ``docs`` (``doc_id``, ``text``) marked in ``labels`` (``doc_id``, ``label`` 0 or 1).

    About ``sample_docs`` labels are used, all if there are fewer, chosen by a hash of their
    id; a fifth of them only calibrates.  The sample is small, so it is sent to the documents.
    ``width`` is the kernel's width in standard deviations.  Null texts count as empty; rows
    without a label are left out.  If no label belongs to a document, every text scores 0.5.
    """
    marks = labels.select("doc_id", F.col("label").cast("double").alias("label")).filter("label IS NOT NULL")
    share = (1 << 30) * min(1.0, sample_docs / max(marks.count(), 1))
    chosen = marks.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share)
    sample = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
              .select("text", "label", (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(5)) == 0).alias("calibrates")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                stats = _per_text(batch.column(0), lambda s: s)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(stats)), batch.column(1), batch.column(2)],
                    names=["stats", "label", "calibrates"])

    measured = sample.mapInArrow(measure, "stats array<double>, label double, calibrates boolean").repartition(8).persist()
    try:
        shape = measured.select(F.posexplode("stats")).groupBy("pos").agg(
            F.avg("col").alias("mean"), F.stddev_pop("col").alias("scale")).orderBy("pos").collect()
        if not shape:
            return undecided(size)
        mean, scale = (np.array([r[c] for r in shape]) for c in ("mean", "scale"))
        scale = np.where(scale > 1e-9, scale, 1.0)
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(mean), size)) / width
        phases = rng.uniform(0, 2 * np.pi, size)

        def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size + 1, size + 2))
            for batch in batches:
                if batch.num_rows:
                    x = fourier(np.array(batch.column(0).to_pylist()), mean, scale, frequencies, phases)
                    total += x.T @ np.column_stack([x, batch.column(1).to_numpy()])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sums"])

        def summed(part: DataFrame) -> np.ndarray:
            return sum(np.frombuffer(r.sums) for r in part.mapInArrow(normal_equations, "sums binary").collect())

        total = summed(measured.filter("NOT calibrates")).reshape(size + 1, size + 2)
        weights = np.linalg.solve(total[:, :-1] + ridge * max(total[-1, -2], 1) / size * np.eye(size + 1), total[:, -1])
        model = QualityModel(mean, scale, frequencies, phases, weights, np.empty(0), np.empty(0))

        def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(model.scores(np.array(batch.column(0).to_pylist()))), batch.column(1)],
                        names=["features", "label"])

        held = measured.filter("calibrates").mapInArrow(raw, "features double, label double")
        if held.isEmpty():
            return model
        steps = IsotonicRegression(featuresCol="features", labelCol="label").fit(held)
        return QualityModel(mean, scale, frequencies, phases, weights, steps.boundaries.toArray(),
                            steps.predictions.toArray())
    finally:
        measured.unpersist()


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The chance that each whole text has label 1: ``doc_id``, ``score``; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(_per_text(batch.column(1), shared.value.scores))], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` scores ``least`` or more."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(_per_text(batch.column(at), shared.value.scores) >= least))

    return docs.mapInArrow(run, docs.schema)
