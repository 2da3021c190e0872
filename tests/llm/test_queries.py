"""The corpus queries over small tables made up for the tests, against plain versions."""

import hashlib
import zlib

import numpy as np
import pytest

from lakeload.llm import queries


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = ["one\ntwo\nthree\n", "é漢\nlast", "", None, "same\n", "same\n", "holds <P>\n"]
    rows = [(i, t, "en", "web", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=4).tolist(), int(rng.integers(0, 10))) for i in range(300)]
    vectors[5], vectors[6], vectors[14] = (5, None, 1), (6, [1.0, None, 2.0, 1.0], 1), (14, [1.0] * 4, None)
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


def test_shard_places(spark, folder):
    docs = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = queries.shard_places(spark, folder).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in got} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in docs.items()}
    assert sorted((r.shard, r.slot) for r in got) == [(i, 0) for i in range(7)]
    assert {(r.law, r.grown_shard) for r in got} == {("rows", None)}


def test_gap_filling_digests(spark, folder):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = {r.doc_id: r for r in queries.gap_filling_digests(spark, folder).collect()}
    assert {i: r.restored_sha256 for i, r in got.items()} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in docs.items()}
    assert [got[i].n for i in range(7)] == [3, 2, 0, 0, 1, 1, 1]
    assert [got[i].form == "plain" for i in range(7)] == [False, False, True, True, False, False, True]


def test_mined_negatives(spark, folder):
    rows = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").collect()
            if r.label is not None and r.embedding and None not in r.embedding]
    ids = np.array([r.vec_id for r in rows])
    labels = np.array([(r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label for r in rows])
    whole = np.floor(256 * np.array([r.embedding for r in rows])).astype(int)
    want = []
    for a in np.flatnonzero(ids % 100 == 0):
        scores = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            want += [(ids[a], ids[p], n, ids[i], scores[p], scores[i]) for n, i in enumerate(near[:5], 1)]
    assert sorted(map(tuple, queries.mined_negatives(spark, folder).collect())) == sorted(tuple(map(int, r)) for r in want)
    assert want
