"""The uniform shuffle: exact sizes, whole rows, and places that are equally likely."""

from collections import Counter
from math import comb

import numpy as np
import pytest

from lakeload.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards


def docs_of(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, slot int, run int, place int, counts int")


@pytest.mark.parametrize("run_rows", [20_000, 7])
def test_shards_hold_every_row_once(spark, run_rows):
    rows = [(i, f"text {i % 5}", "old", 1, 2, 3, 4) for i in range(203)] + [(None, None, None, None, None, None, None)] * 3
    docs = docs_of(spark, rows).repartition(5)
    got = shuffle_into_shards(docs, 8, run_rows=run_rows).collect()
    assert Counter((r.doc_id, r.text, r.run, r.place, r.counts) for r in got) == Counter((*r[:2], *r[4:]) for r in rows)
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [25, 25, 26, 26, 26, 26, 26, 26]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_few_or_no_rows(spark):
    docs = docs_of(spark, [(i, "", "", 0, 0, 0, 0) for i in range(3)])
    assert sorted((r.shard, r.slot) for r in shuffle_into_shards(docs, 8).collect()) == [(0, 0), (1, 0), (2, 0)]
    assert shuffle_into_shards(docs.limit(0), 8).count() == 0


def test_counts_follow_their_distribution():
    rng = np.random.default_rng(2)
    for good, bad, drawn in ((5, 7, 4), (3, 2, 4), (30, 70, 20)):
        found = Counter(hypergeometric(good, bad, drawn, rng) for _ in range(20000))
        for k in range(drawn + 1):
            chance = comb(good, k) * comb(bad, drawn - k) / comb(good + bad, drawn)
            assert abs(found[k] / 20000 - chance) < 0.015
    assert abs(hypergeometric(10**12, 10**12, 10**9, rng) - 5 * 10**8) < 2 * 10**5  # far over 32 bits


def test_matrix_keeps_both_sizes():
    parts, shards = [0, 10, 500, 3, 1000, 1], [190, 189, 189, 189, 189, 189, 189, 190]
    shares = []
    for seed in range(200):
        matrix = communication_matrix(parts, shards, seed)
        assert matrix.min() >= 0 and matrix.sum(0).tolist() == shards and matrix.sum(1).tolist() == parts
        shares.append(matrix[4])
    # Also the last shard gets its share of a partition, with the spread of a uniform shuffle.
    mean, spread = np.mean(shares, 0), np.std(shares, 0)
    assert (abs(mean - 1000 * np.array(shards) / 1514) < 2).all() and (abs(spread - 6.1) < 1.5).all()


def test_places_are_equally_likely(spark):
    docs = spark.range(40).withColumnRenamed("id", "doc_id").repartition(3, "doc_id")
    seen = Counter()
    for seed in range(12):
        got = shuffle_into_shards(docs, 4, seed).collect()
        seen.update((r.doc_id // 10, r.shard) for r in got)
    assert len(seen) == 16 and max(seen.values()) < 55 and min(seen.values()) > 12
