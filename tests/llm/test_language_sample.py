"""The training sample of language identification, over texts made up for the test."""

import numpy as np

from lakeload.llm import language


def test_copies_neither_hide_a_language_nor_count_twice(spark):
    few = [(f"text {i} of language {k}", k) for k in "abcdef" for i in range(3)]
    once = language.train(spark.createDataFrame(few, "text string, lang string"), sample_docs=20)
    often = language.train(spark.createDataFrame(few * 500, "text string, lang string"), sample_docs=20)
    assert list(often) == list("abcdef")
    for lang, tree in once.items():
        for a, b in zip(tree.grams + tree.costs, often[lang].grams + often[lang].costs, strict=True):
            assert np.array_equal(a, b)
