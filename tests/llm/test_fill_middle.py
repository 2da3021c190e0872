"""Fill-in-middle examples against a plain version, over texts made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from lakeload.llm.fill_middle import Marks, fill_in_middle, line_ends, restored


def plain_version(doc_id, text, percent, suffix_first):
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    lines = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    n = len(lines)
    one, two = sorted((a % (n + 1), b % (n + 1)))
    if not text or re.search("<[PSM]>", text) or c % 100 >= percent:
        return n, "plain", None, None, text or ""
    prefix, middle, suffix = ("".join(x) for x in (lines[:one], lines[one:two], lines[two:]))
    if d % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("percent", "suffix_first"), [(100, 50), (60, 10)])
def test_like_the_plain_version(spark, percent, suffix_first):
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab\n\n é漢😀\r\x0b\x8a ", k=rng.randint(0, 60))) for _ in range(400)]
    texts += [None, "", "\n", "\n\n\n", "no end", "end\n", "holds <S>\na mark\n", "<P", "a<\nS>\n<<\nP\n", "x\n" * 50000,
              "long line " * 20000, "same\ntext\n", "same\ntext\n"]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(5, "an id\ntwice\n", ""), (None, "no\nid\n", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    made = fill_in_middle(docs, percent=percent, suffix_first=suffix_first).withColumn("back", restored())
    got = sorted(map(tuple, made.collect()), key=str)
    assert got == sorted(((i, *plain_version(i, t, percent, suffix_first), t or "") for i, t, _ in rows), key=str)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_marks_in_every_place_of_a_word():
    data = np.random.default_rng(1).choice(np.array([10, 0, 11, 138, 255, 9], np.uint8), 4096)
    marks, places = Marks(line_ends(data.view("<u8"))), np.flatnonzero(data == 10)
    assert (marks.select(np.arange(1, len(places) + 1)) == places).all()
    assert (marks.rank(np.arange(4097)) == np.concatenate([[0], np.cumsum(data == 10)])).all()
