"""Shared column expressions: control codes, line types, delivery days, sums."""

import datetime as dt


from lakeload.functions.columns import control_code, line_type, part_id_date, zero_sum


def test_control_code_normalises_case_space_and_null(spark):
    df = spark.createDataFrame([(" u",), ("D",), (None,), ("x ",)], "c string")
    assert [r[0] for r in df.select(control_code("c")).collect()] == ["U", "D", "I", "X"]


def test_line_type_by_sign(spark):
    df = spark.createDataFrame([(-2,), (0,), (3,), (None,)], "q long")
    assert [r[0] for r in df.select(line_type("q")).collect()] == ["return", "zero", "sale", "unknown"]


def test_part_id_date_is_null_when_malformed(spark):
    df = spark.createDataFrame([("20240131",), ("2024-01-31",), ("x",)], "p string")
    assert [r[0] for r in df.select(part_id_date("p")).collect()] == [dt.date(2024, 1, 31), None, None]


def test_zero_sum_gives_zero_for_all_null(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 5)], "k int, v long")
    got = dict(df.groupBy("k").agg(zero_sum("v").alias("s")).select("k", "s").collect())
    assert got == {1: 0, 2: 5}
