"""Current lines: later batches win, deletes remove, ambiguity fails, increments add up."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import types as T

from lakeload.operators.current import current_lines, latest_per_key, standard_lines

LANDING = T.StructType([
    T.StructField("nm_part_id", T.StringType()), T.StructField("nm_retail", T.StringType()),
    T.StructField("nm_process_id", T.StringType()), T.StructField("cd_store", T.StringType()),
    T.StructField("cd_product", T.StringType()), T.StructField("dt_sale", T.DateType()),
    T.StructField("nr_ticket", T.StringType()), T.StructField("nr_item", T.IntegerType()),
    T.StructField("vl_quantity_sold", T.LongType()), T.StructField("vl_gross_amount", T.DecimalType(18, 2)),
    T.StructField("vl_discount", T.DecimalType(18, 2)), T.StructField("cd_update_control", T.StringType()),
    T.StructField("ts_extracted", T.TimestampNTZType()), T.StructField("ds_attributes", T.StringType()),
])
# Landing rows below are made up for the test.
D = dt.date(2023, 5, 1)


def row(proc, day, store, ticket, item, qty, code, product="P1 "):
    return ("2023050" + str(day), "acme", proc, store, product, D, ticket, item, qty,
            decimal.Decimal("1.00") * (qty or 0), None, code, dt.datetime(2023, 5, day, 3), None)


def lines(spark, rows):
    return spark.createDataFrame(rows, LANDING)


def keyset(df):
    return sorted((r.cd_store, r.nr_ticket, r.nr_item, r.vl_quantity_sold, r.nm_process_id) for r in df.collect())


def test_latest_batch_wins_and_delete_removes(spark):
    rows = [row("p1", 2, " 001", "t1", 1, 1, None), row("p1", 2, "001", "t1", 2, 1, "I"),
            row("p2", 3, "001 ", "t1", 1, 5, " u"), row("p3", 4, "001", "t1", 2, 1, "d"),
            row("p1", 2, "001", "t2", 1, 7, "I"), row("p1", 2, "001", "t2", 1, 7, "I")]
    out = current_lines(lines(spark, rows))
    assert keyset(out) == [("001", "t1", 1, 5, "p2"), ("001", "t2", 1, 7, "p1")]
    assert {r.cd_product for r in out.collect()} == {"P1"}


def test_ambiguous_batch_fails_when_strict(spark):
    rows = [row("p1", 2, "001", "t1", 1, 1, "I"), row("p1", 2, "001", "t1", 1, 2, "I")]
    with pytest.raises(Exception, match="ambiguous"):
        current_lines(lines(spark, rows)).collect()
    relaxed = current_lines(lines(spark, rows), strict=False)
    assert keyset(relaxed) == [("001", "t1", 1, 2, "p1")]


def test_strict_merge_shuffles_rows_once_and_allows_copies(spark):
    copied = [row("p1", 2, "001", "t1", 1, None, None), row("p2", 3, None, "t2", 1, 2, "I", product=None)]
    rows = copied * 3 + [row("p2", 3, "001", "t1", 2, 1, "I"), row("p3", 4, "001", "t1", 2, 3, "U")]
    merged = latest_per_key(standard_lines(lines(spark, rows)))
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted((r.nr_ticket, r.nr_item, r.cd_store, r.vl_quantity_sold) for r in merged.collect()) == [
        ("t1", 1, "001", None), ("t1", 2, "001", 3), ("t2", 1, None, 2)]


@pytest.mark.parametrize("other", [row("p1", 2, "001", "t1", 1, None, "I"), row("p1", 2, "001", "t1", 1, 1, "D"),
                                   row("p1", 2, "001", "t1", 1, 1, "I", product=None)])
def test_an_overruled_batch_may_not_be_ambiguous_either(spark, other):
    first = row("p1", 2, "001", "t1", 1, 1, "I")
    with pytest.raises(Exception, match="ambiguous"):
        current_lines(lines(spark, [first, first, other, other, row("p2", 3, "001", "t1", 1, 5, "U")])).collect()
