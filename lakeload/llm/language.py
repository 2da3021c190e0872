"""Language identification by prediction by partial matching.

Each language has a context tree over bytes: how often each byte followed each context of
up to ``ORDER`` bytes in its training texts.  A text costs, under a language, the sum over
its bytes of minus the log of their probability.  The probability comes from the longest
known context; a byte new to that context pays an escape and tries a shorter one.  The
counts are frozen after training, so a text's cost is exact and depends on nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.arrays import blocks, flat_bytes

ORDER = 4
UNKNOWN = "und"


def _codes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The ``ORDER`` bytes before each byte and itself, as one number; texts begin after zeros."""
    codes = data.astype(np.int64)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(1, min(ORDER, len(data) - 1) + 1):
        codes[back:] |= np.where(place[back:] >= back, data[:-back], 0).astype(np.int64) << (8 * back)
    return codes


@dataclass
class ContextTree:
    """Frozen counts of one language: for each order, sorted grams and their costs in bits.

    ``costs[n]`` belong to grams of ``n`` context bytes and a last byte; ``escapes[n]`` to
    contexts of ``n`` bytes.  Probabilities are those of PPM method C: a context seen ``t``
    times with ``d`` different bytes escapes with ``d / (t + d)``.
    """

    grams: list[np.ndarray]
    costs: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    @classmethod
    def from_counts(cls, codes: np.ndarray, counts: np.ndarray) -> ContextTree:
        tree = cls([], [], [], [])
        for order in range(ORDER + 1):
            grams, own = np.unique(codes & ((1 << (8 * order + 8)) - 1), return_inverse=True)
            times = np.bincount(own, counts, len(grams))
            contexts, of = np.unique(grams >> 8, return_inverse=True)
            total = np.bincount(of, times, len(contexts)) + np.bincount(of, minlength=len(contexts))
            tree.grams.append(grams)
            tree.costs.append(np.log2(total[of] / times))
            tree.contexts.append(contexts)
            tree.escapes.append(np.log2(total / np.bincount(of, minlength=len(contexts))))
        return tree

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """The cost of each byte after its context."""
        cost, open_ = np.zeros(len(codes)), np.arange(len(codes))
        for order in range(ORDER, -1, -1):
            gram = codes[open_] & ((1 << (8 * order + 8)) - 1)
            at, known = _find(self.grams[order], gram)
            cost[open_[known]] += self.costs[order][at[known]]
            open_, gram = open_[~known], gram[~known]
            at, known = _find(self.contexts[order], gram >> 8)
            cost[open_[known]] += self.escapes[order][at[known]]
        cost[open_] += 8.0  # a byte the language never had
        return cost


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


def train(labelled: DataFrame, sample_docs: int = 4000) -> dict[str, ContextTree]:
    """Context trees of the languages in ``labelled`` (``text``, ``lang``).

    About ``sample_docs`` different texts of each language are counted, all if it has fewer;
    they are chosen by a hash of their text, and copies count once.  Rows without a language
    or text are left out.
    """
    rows = (labelled.select("text", "lang", F.xxhash64("text").alias("hash"))
            .filter("lang IS NOT NULL AND length(text) > 0"))
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count_distinct("hash").alias("n")).collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_docs / n))])
    chosen = (rows.filter(F.pmod("hash", F.lit(1 << 40)) < share[F.col("lang")] * (1 << 40))
              .dropDuplicates(["lang", "hash"]).select("text", "lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(1).to_numpy(zero_copy_only=False)
            for lang in sorted(set(langs)):
                data, offsets = flat_bytes(batch.column(0).filter(pa.array(langs == lang)))
                for low, high in blocks(offsets, 4 << 20):
                    part = _codes(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
                    codes, counts = np.unique(part, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(codes)), pa.array(codes), pa.array(counts)], names=["lang", "code", "n"])

    table = (chosen.mapInArrow(count, "lang string, code long, n long")
             .groupBy("lang", "code").agg(F.sum("n").alias("n"))).toArrow()
    langs = np.array(table.column("lang").to_pylist(), object)
    codes, counts = (table.column(c).to_numpy() for c in ("code", "n"))
    return {k: ContextTree.from_counts(codes[langs == k], counts[langs == k]) for k in sorted(set(langs))}


def identify(docs: DataFrame, trees: dict[str, ContextTree]) -> DataFrame:
    """The language of each whole text: ``doc_id``, ``lang_pred``, ``score``, ``bits_per_byte``.

    ``lang_pred`` is the language with the shortest code for the text, the first by name in
    a tie; ``score`` is its share of the probability over all languages.  A null text, or one
    without a letter, gives ``und`` and 0, as does an empty ``trees``.
    """
    langs = sorted(trees)
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_bytes(batch.column(1))
            bits = np.zeros((len(langs), batch.num_rows))
            for low, high in blocks(offsets, 4 << 20):
                part = offsets[low:high + 1] - offsets[low]
                seen = pa.array(_codes(data[offsets[low]:offsets[high]], part)).dictionary_encode()
                index, codes = seen.indices.to_numpy(), seen.dictionary.to_numpy()
                for i, lang in enumerate(langs):
                    total = np.concatenate([[0.0], np.cumsum(shared.value[lang].bits(codes)[index])])
                    bits[i, low:high] = np.diff(total[part])
            best = bits.argmin(axis=0)
            share = 1 / np.exp2(np.minimum(0, bits.min(axis=0) - bits)).sum(axis=0)
            names = pa.array(langs, pa.string()).take(pa.array(best))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), names, pa.array(share), pa.array(bits.min(axis=0) / np.maximum(np.diff(offsets), 1))],
                names=["doc_id", "lang_pred", "score", "bits_per_byte"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", F.when(lettered, F.col("text")).alias("text"))
    if not langs:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(0.0).alias("bits_per_byte"))
    scored = rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, "
                                    "score double, bits_per_byte double")
    coded = F.col("bits_per_byte") > 0
    return scored.select("doc_id", F.when(coded, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                         F.when(coded, F.col("score")).otherwise(0.0).alias("score"), "bits_per_byte")
