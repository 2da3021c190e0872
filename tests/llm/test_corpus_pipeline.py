"""Stages of the corpus pipeline over rows without an id and rows delivered twice, made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long"


def documents(spark, rows):
    """Each row in a partition of its own."""
    rows = [(i, t, None if t is None else len(t)) for i, t in rows]
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), SCHEMA)


def texts(n):
    rng = random.Random(5)
    return [" ".join(f"w{rng.randrange(10_000)}" for _ in range(80)) for _ in range(n)]


def found(df):
    return sorted(((r.doc_id, r.text, r.n_chars) for r in df.collect()), key=str)


def test_one_row_of_each_group_stays(spark):
    a, b, c, d, e = texts(5)
    rows = [(7, a), (7, a), (None, b), (None, c), (None, c), (3, d), (None, d), (9, d + " more"), (5, e), (5, b + " " + a),
            (8, ""), (8, ""), (6, "")]
    got = found(corpus_pipeline.distinct_documents(spark, documents(spark, rows), ""))
    want = [(7, a), (None, b), (None, c), (3, d), (5, e), (5, b + " " + a), (8, ""), (6, "")]
    assert got == sorted(((i, t, len(t)) for i, t in want), key=str)


def test_phrases_of_repeated_rows_stay(spark):
    a, b, c, d = texts(4)
    rows = [(7, a), (7, a), (None, b), (None, c + " " + d), (4, d), (4, "short")]
    got = found(corpus_pipeline.fresh_phrases(spark, documents(spark, rows), ""))
    want = [(7, a), (None, b), (None, c + " "), (4, ""), (4, "short")]
    assert got == sorted(((i, t, len(t)) for i, t in want), key=str)


def test_other_columns_stay(spark):
    a, b = texts(2)
    rows = [(1, a, 5, "x", "y", "z", 3), (2, a, 5, None, "y", "z", 3), (3, b, 5, "x", "y", None, 3)]
    docs = spark.createDataFrame(rows, SCHEMA + ", number string, row string, content string, n_words int")
    assert sorted(map(tuple, corpus_pipeline.distinct_documents(spark, docs, "").collect())) == [rows[0], rows[2]]
    got = corpus_pipeline.fresh_phrases(spark, docs.drop("n_words"), "")
    assert got.columns == docs.columns[:-1]
    assert sorted(map(tuple, got.collect())) == [(i, t, len(t), *r[3:6]) for r, (i, t) in zip(
        rows, [(1, ""), (2, ""), (3, b)], strict=True)]


def test_empty_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for stage in (corpus_pipeline.distinct_documents, corpus_pipeline.fresh_phrases):
        assert stage(spark, docs, "").count() == 0
