"""Hard negatives against comparing all rows, over vectors made up for the tests."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeload.llm.hard_negatives import hard_negatives, hilbert_keys, whole_numbers


def all_pairs(rows, least, most):
    ids, labels, vectors = (np.array(x) for x in zip(*rows, strict=True))
    out = []
    for a in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a]
                    and least * scores[p] <= 100 * scores[i] <= most * scores[p]]
            out += [(ids[a], ids[p], n, ids[i], scores[p], scores[i]) for n, i in enumerate(fits[:5], 1)]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize(("near", "bits", "zone_rows"), [(False, 14, 512), (True, 4, 8)])
def test_like_comparing_all_rows(spark, near, bits, zone_rows):
    rng = np.random.default_rng(5)
    labels = rng.choice([0, 0, 0, 1, 2, 9], 700)
    centres = rng.normal(size=(10, 12)) * 300
    vectors = (rng.normal(size=(700, 12)) * 50 + (centres[labels] * 0.2 + centres[rng.integers(0, 10, 700)] if near else 0))
    vectors = vectors.astype(np.int64)
    vectors[100:300] = vectors[100]  # one vector on many rows, under several labels
    rows = [(i, int(g), v.tolist()) for i, (g, v) in enumerate(zip(labels, vectors, strict=True))]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, vector array<long>, block string")
    got = hard_negatives(table.repartition(4), F.col("vec_id") % 10 == 0, block_bits=bits, zone_rows=zone_rows)
    assert sorted(map(tuple, got.collect())) == all_pairs(rows, 80, 100)
    got = hard_negatives(table, F.col("vec_id") % 10 == 0, least=50, most=130, block_bits=bits)
    assert sorted(map(tuple, got.collect())) == all_pairs(rows, 50, 130)


def test_odd_rows(spark):
    big = 2 ** 29
    rows = [(0, 1, [big, 3]), (1, 1, [big, 1]), (2, 2, [big, 0]), (3, 2, [big, 2]), (3, 2, [big, 2]), (3, 3, [0, 0]),
            (4, None, [big, 1]), (5, 2, None), (None, 2, [big, 0]), (10, 7, [1, 1])]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    got = sorted(map(tuple, hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    square = big * big
    assert got == [(0, 1, 1, 2, square + 3, square)]  # row 3 scores over its positive, and row 10 has none
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(table, F.lit(False)).count() == 0


def test_whole_numbers(spark):
    nan, inf = float("nan"), float("inf")
    rows = [([0.5, -0.001],), ([nan, 1.0],), ([inf, 1.0],), ([None, 1.0],), (None,), ([],)]
    got = spark.createDataFrame(rows, "v array<float>").select(whole_numbers("v", 256)).collect()
    assert [r[0] for r in got] == [[128, -1], None, None, None, None, []]


def test_curve_takes_steps_of_one_cell():
    for bits, dims in ((3, 2), (2, 3), (4, 2), (1, 5)):
        cells = np.array(list(product(range(1 << bits), repeat=dims)))
        keys = [k.tobytes() for k in hilbert_keys(cells, bits)]
        assert len(set(keys)) == len(cells)
        path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
