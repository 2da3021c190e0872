"""Repeated phrases and strings against brute force, over rows made up for the test."""

import random
from collections import Counter

import numpy as np
import pytest

from lakeload.llm.byte_dedup import drop_repeated_strings, repeated_string_spans
from lakeload.llm.passages import without_ranges
from lakeload.llm.phrase_dedup import FmIndex, drop_repeated_phrases, repeated_phrase_spans
from lakeload.llm.suffixes import suffix_array

SCHEMA = "doc_id long, text string, kept string, start int, key long"


def corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = [f"w{i}é" if i % 9 == 0 else f"w{i}" for i in range(400)]
    passage = [rng.choice(words) for _ in range(60)]
    rows = []
    for i in range(60):
        text = [rng.choice(words) for _ in range(rng.randint(0, 150))]
        if i % 3 == 0:
            at, cut = rng.randint(0, len(text)), rng.randint(0, 20)
            text[at:at] = passage[cut:cut + rng.randint(30, 60)]
        rows.append("  ".join(text[:5]) + "\t\n" + " ".join(text[5:]))
    near = rows[7].split()
    rows += [rows[5], rows[5], " ".join(near[:20] + ["changed"] + near[20:]), "", None, " \n ", "a " * 300,
             "ab" * 200, " ".join(passage) + " " + " ".join(passage), "x y\x00 z" * 50]
    ids = list(range(len(rows)))
    rng.shuffle(ids)
    return [(i, t, "other", 1, 2) for i, t in zip(ids, rows, strict=True)]


def words_of(text):
    return (text or "").encode().split()


def phrases_by_hand(rows, width):
    seen = Counter(tuple(w[i:i + width]) for _, t, *_ in rows
                   for w in [words_of(t)] for i in range(len(w) - width + 1))
    out = {}
    for doc, text, *_ in rows:
        w = words_of(text)
        gone = {j for i in range(len(w) - width + 1) if seen[tuple(w[i:i + width])] > 1 for j in range(i, i + width)}
        out[doc] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def strings_by_hand(rows, width):
    seen, out = set(), {}
    for doc, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - width + 1):
            if data[i:i + width] in seen:
                gone[i:i + width] = True
            seen.add(data[i:i + width])
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out[doc] = (len(data), int(gone.sum()), runs, bytes(b for b, g in zip(data, gone, strict=False) if not g))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_phrases(spark, seed):
    rows = corpus(seed)
    got = {r.doc_id: (r.n_words, r.n_removed, b" ".join(r.text.encode().split()))
           for r in drop_repeated_phrases(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert got == phrases_by_hand(rows, 35)
    assert sum(x[1] for x in got.values()) > 500


@pytest.mark.parametrize("seed", [1, 2])
def test_strings(spark, seed):
    rows = corpus(seed)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in drop_repeated_strings(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert got == strings_by_hand(rows, 100)


@pytest.mark.parametrize("limits", [{"shard_bytes": 100}, {"crowd": 1}])
def test_anchor_larger_than_a_shard(spark, limits):
    rows = corpus(3)
    docs = spark.createDataFrame(rows, SCHEMA)
    phrases = without_ranges(docs, repeated_phrase_spans(docs, **limits), "word")
    assert {r.doc_id: r.n_removed for r in phrases.collect()} == {
        k: v[1] for k, v in phrases_by_hand(rows, 35).items()}
    strings = without_ranges(docs, repeated_string_spans(docs, **limits), "byte")
    assert {r.doc_id: r.n_removed for r in strings.collect()} == {
        k: v[1] for k, v in strings_by_hand(rows, 100).items()}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert drop_repeated_phrases(docs).count() == 0
    assert drop_repeated_strings(docs).count() == 0


def test_suffix_array_and_index():
    rng = np.random.default_rng(5)
    symbols = rng.integers(1, 4, 300)
    order = suffix_array(symbols, 300)
    assert order.tolist() == sorted(range(300), key=lambda i: symbols[i:].tolist())
    index = FmIndex(np.append(symbols, 0), 16)
    low, high = np.array([0]), np.array([301])
    text = symbols.tolist()
    for n in range(1, 9):
        low, high = index.extend(symbols[[50 - n]], low, high)
        expected = sum(text[i:i + n] == text[50 - n:50] for i in range(300 - n + 1))
        assert high[0] - low[0] == expected


@pytest.mark.parametrize("crowd", [200_000, 1])
def test_rows_that_repeat_an_id_are_one_document(spark, crowd):
    rows = corpus(3)
    once = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    twice = once.union(once).union(once.filter("doc_id % 2 = 0"))
    for spans, width in ((repeated_phrase_spans, 35), (repeated_string_spans, 100)):
        unit = "word" if width == 35 else "byte"
        want, got = ({tuple(r) for r in without_ranges(d, spans(d, width, crowd=crowd), unit).collect()} for d in (once, twice))
        assert got == want


def test_strings_of_rows_without_an_id_or_with_a_shared_one(spark):
    rng = random.Random(4)
    first, second, third = ("".join(rng.choices("abcdefgh ", k=n)) for n in (300, 150, 500))
    rows = [(None, first, 1), (None, first, 2), (7, first, 3), (5, second, 4), (5, third + second, 5), (5, third, 6),
            (9, None, 7), (None, None, 8), (7, first, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, own_id int")
    for spread in (docs.coalesce(1), docs.repartition(4)):
        got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in drop_repeated_strings(spread).collect())
        assert [x[:2] for x in got] == [(0, 0), (0, 300), (0, 300), (5, 150), (5, 500), (5, 650), (7, 300), (9, 0)]
        assert [x[2] for x in got if x[0] != 5] == [0, 300, 300, 0, 0]
        assert sum(x[2] for x in got if x[0] == 5) == 650  # one copy of each of the two texts stays
