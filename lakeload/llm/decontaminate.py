"""Finds benchmark questions and answers inside documents with one Aho-Corasick automaton.

Texts are compared as lower-case words without ASCII punctuation.  Every run of ``width``
words of an item is a pattern.  The automaton reads words, not bytes: each different word of
the benchmark is a letter of its own, so a pattern has at most ``width`` letters.  One scan of
a document finds all patterns, and the hits are mapped back to byte offsets of the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: The letter of every word that no benchmark item has.
_OTHER = "\0"


def _plain(text: str | None) -> bytes:
    return (text or "").encode().translate(_PLAIN)


def build_automaton(items: list[tuple[str | None, str]], width: int) -> tuple:
    """The automaton of all runs of ``width`` words of the items, and the letter of each word.

    A pattern's value is its number of words and the ids of its items.  Letters are Unicode
    code points, so the items may have about 1.1 million different words.
    """
    import ahocorasick
    letters: dict[bytes, str] = {}
    patterns: dict[str, set] = defaultdict(set)
    for item, text in items:
        line = "".join([letters.setdefault(w, chr(len(letters) + 1)) for w in _plain(text).split()])
        for i in range(max(1, len(line) - width + 1) if line else 0):
            patterns[line[i:i + width]].add(item)
    automaton = ahocorasick.Automaton()
    shared: dict[frozenset, frozenset] = {}
    for pattern, found in patterns.items():
        owners = frozenset(found)
        automaton.add_word(pattern, (len(pattern), shared.setdefault(owners, owners)))
    automaton.make_automaton()
    return automaton, letters


def _shared_automaton(benchmark: DataFrame, width: int) -> Broadcast:
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter("text IS NOT NULL").distinct()
    return benchmark.sparkSession.sparkContext.broadcast(build_automaton(list(map(tuple, items.collect())), width))


def _matches(automaton, letters: dict[bytes, str], words: list[bytes]) -> list:
    """The last word of each pattern found, with the pattern's value."""
    return list(automaton.iter("".join(map(letters.get, words, repeat(_OTHER))))) if words and letters else []


_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))


def _hits(automaton, letters: dict[bytes, str], text: str | None) -> tuple[int, list, list]:
    """Word count, items and merged hit spans of one text."""
    plain = _plain(text)
    words = plain.split()
    matches = _matches(automaton, letters, words)
    if not matches:
        return len(words), [], []
    hit, owners = np.zeros(len(words) + 2, bool), set()
    for last, (size, own) in matches:
        hit[last - size + 2:last + 2] = True
        owners |= own
    edges = np.flatnonzero(hit[1:] != hit[:-1])
    inside = np.concatenate([[False], np.frombuffer(plain, np.uint8) != 32, [False]])
    bounds = np.flatnonzero(inside[1:] != inside[:-1])
    first, last = edges[::2], edges[1::2]
    spans = [{"first": a, "last": b, "start": s, "end": e} for a, b, s, e in zip(
        first.tolist(), last.tolist(), bounds[2 * first].tolist(), bounds[2 * last - 1].tolist(), strict=True)]
    return len(words), sorted(x for x in owners if x is not None), spans


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Where each document repeats a benchmark: ``doc_id``, ``n_words``, ``items``, ``spans``.

    ``benchmark`` has ``item_id`` and ``text``.  A document word is hit when it lies in a run
    of ``width`` words that an item has too; an item of fewer words must occur whole.
    ``items`` are the ids found, sorted as text (items without an id still hit).  A span has
    word numbers ``first`` to ``last`` and byte offsets ``start`` to ``end``, ends excluded.
    Null texts have no words.  The automaton is built once and sent to all tasks, so the whole
    benchmark must fit into memory: it takes about a kilobyte for each benchmark word.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = _shared_automaton(benchmark, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_hits(*shared.value, text) for text in batch.column(1).to_pylist()]
            counts, items, spans = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(spans, _SPANS)],
                names=["doc_id", "n_words", "items", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, items array<string>, "
             "spans array<struct<first: int, last: int, start: int, end: int>>")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` shares nothing with a benchmark."""
    at = docs.columns.index("text")
    shared = _shared_automaton(benchmark, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [not _matches(*shared.value, _plain(text).split()) for text in batch.column(at).to_pylist()]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
