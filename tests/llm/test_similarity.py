"""Near copies and nearest neighbours against brute force, over rows made up for the tests."""

import random

import numpy as np

from lakeload.llm.near_copies import joined_groups, link_counts, near_copies
from lakeload.llm.neighbours import nearest_neighbours


def test_near_copies(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(500)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(120)]
    for i in range(0, 40):
        near = texts[i].split()
        near[rng.randrange(len(near))] = "changed"
        texts.append(" ".join(near))
    base = rng.choices(words, k=200)
    for i in range(30):  # a large group of near copies
        texts.append(" ".join([*base[:5 * i], "x", *base[5 * i:]]))
    texts += [texts[0]] * 5 + [texts[1].upper() + "!", None, "", "...", "...", "one two", "One two.", "long " * 30000]
    ids = rng.sample(range(1000), len(texts))
    rows = [(i, t, 1, 2) for i, t in zip(ids, texts, strict=True)]
    got = {r.doc_id: r for r in near_copies(
        spark.createDataFrame(rows, "doc_id long, text string, group_id int, content int").repartition(3)).collect()}
    assert len(got) == len(rows)

    def shingles(text):
        w = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else None

    sets = {i: shingles(t) for i, t, *_ in rows}
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    for _ in range(len(rows)):
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    assert {i: r.group_id for i, r in got.items()} == group
    different = {s: min(i for i in sets if sets[i] == s) for s in sets.values() if s}
    count = {s: sum(len(s & t) >= 0.8 * len(s | t) for t in different) - 1 for s in different}
    assert {i: r.n_links for i, r in got.items()} == {i: count.get(sets[i], 0) for i in got}
    assert max(count.values()) >= 10
    assert all(r.n_copies == sum(sets[i] == s for s in sets.values()) - 1 for i, r in got.items() if sets[i])


def test_link_counts_in_blocks(spark):
    sets = [np.unique(np.r_[np.arange(100), 1000 + i]).astype(np.uint64) for i in range(20)]
    sets.append(np.arange(50, 150, dtype=np.uint64))
    members = spark.createDataFrame([(i, 0) for i in range(21)], "leader long, root long")
    rows = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate(sets)], "doc_id long, shingles binary")
    for size in (256, 3):
        assert dict(link_counts(members, rows, 0.8, size).collect()) == {**dict.fromkeys(range(20), 19), 20: 0}


def test_crowded_subtree_is_compared_across_groups(spark):
    # Sets of 100 shingles; each run of ten is a chain of links, and no run is linked to another.
    sets = [np.arange(100 * (i // 10) + 5 * i, 100 * (i // 10) + 5 * i + 100, dtype=np.uint64) for i in range(40)]
    crowded = spark.createDataFrame([(i, t, 9) for i in range(40) for t in (0, 1)], "doc_id long, tree int, prefixes long")
    # So far 0 to 6 and 20 to 29 are known as groups, the others as none.
    members = spark.createDataFrame([(i, 0) for i in range(7)] + [(i, 20) for i in range(20, 30)], "leader long, root long")
    rows = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate(sets)], "doc_id long, shingles binary")
    for size in (256, 3):
        got = dict(joined_groups(crowded, members, rows, 0.8, size).collect())
        assert got == {i: i // 10 * 10 for i in range(40)}
    one_group = crowded.filter("doc_id BETWEEN 20 AND 29")
    assert joined_groups(one_group, members, rows, 0.8).count() == 17


def test_no_near_copies(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    one = near_copies(spark.createDataFrame([(7, "a b c")], "doc_id long, text string")).first()
    assert (one.group_id, one.n_links) == (7, 0)


def vectors(spark, rows):
    return spark.createDataFrame([(*r, "other") for r in rows], "vec_id long, vector array<float>, rank string")


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(20, 16))
    data = (centres[rng.integers(0, 20, 3000)] + 0.5 * rng.normal(size=(3000, 16))).astype(np.float32)
    data[100:1100] = data[100]  # one vector on a third of all rows
    table = vectors(spark, [(i, v.tolist()) for i, v in enumerate(data)])
    asked = table.filter("vec_id % 20 = 0")
    got = {}
    for r in nearest_neighbours(table, asked, 20, block_rows=150).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact = data.astype(float)
    found = []
    for i in range(0, 3000, 20):
        scores = np.einsum("ij,j->i", exact, exact[i])
        best = [j for j in np.lexsort((np.arange(3000), -scores.round(9))) if j != i][:20]
        found.append(len({v for v, _ in got[i]} & set(best)) / 20)
        assert [v for v, _ in got[i]] == [v for v, _ in sorted(got[i], key=lambda x: (-x[1], x[0]))]
        assert np.allclose([s for _, s in got[i]], scores[[v for v, _ in got[i]]], atol=1e-12)
    assert np.mean(found) >= 0.9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, None), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [0.0, 0.0]),
            (7, [None, 1.0]), (8, [-1.0, 0.0])]
    table = vectors(spark, rows)
    got = [(r.query_id, r["rank"], r.vec_id, r.score) for r in nearest_neighbours(table, table, 2).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 0.5), (1, 1, 0, 1.0), (1, 2, 2, 0.5), (2, 1, 0, 0.5), (2, 2, 1, 0.5),
                   (8, 1, 2, -0.5), (8, 2, 0, -1.0)]
    assert nearest_neighbours(table.limit(0), table, 2).count() == 0


def test_repeated_vectors_count_once(spark):
    rows = [(0, [1.0, 0.0])] * 3 + [(1, [0.9, 0.0])] * 30 + [(1, [2.0, 0.0]), (2, [0.5, 0.0]), (None, [3.0, 0.0])]
    table = vectors(spark, rows).repartition(4)
    got = [(r.query_id, r["rank"], r.vec_id, r.score) for r in nearest_neighbours(table, table.filter("vec_id = 0"), 20).collect()]
    assert sorted(got) == [(0, 1, 1, float(np.float32(0.9))), (0, 2, 2, 0.5)]
