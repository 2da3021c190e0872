"""Merge, update, delete and compaction on a small partitioned table (made-up rows)."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.operators.mutate import compact, delete_where, merge_upsert, replace_partitions, update_where
from lakeload.operators.tables import create_table, quote_ident, recover_partitions
from lakeload.sinks.writers import write_files

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("value", T.LongType()),
                       T.StructField("part", T.StringType())])
START = [(1, 10, "a"), (2, None, "a"), (3, 30, "b")]


@pytest.fixture
def table(spark, tmp_root):
    path = f"{tmp_root}/t"
    write_files(spark.createDataFrame(START, SCHEMA), "parquet", path, "overwrite", partition_by=["part"])
    return path


def read(spark, path):
    return sorted(tuple(r) for r in spark.read.schema(SCHEMA).parquet(path).select("id", "part", "value").collect())


def files(path, part):
    folder = os.path.join(path.replace("file:", ""), f"part={part}")
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet")) if os.path.isdir(folder) else None


def test_merge_moves_key_and_removes_emptied_partition(spark, table):
    src = spark.createDataFrame([(3, 31, "a"), (4, 40, "c")], SCHEMA)
    merge_upsert(spark, table, SCHEMA, ["part"], src, ["id"])
    assert read(spark, table) == [(1, "a", 10), (2, "a", None), (3, "a", 31), (4, "c", 40)]
    assert files(table, "b") is None


def test_ambiguous_merge_fails_and_leaves_target(spark, table):
    before = read(spark, table)
    src = spark.createDataFrame([(1, 11, "a"), (1, 12, "a")], SCHEMA)
    with pytest.raises(ValueError):
        merge_upsert(spark, table, SCHEMA, ["part"], src, ["id"])
    assert read(spark, table) == before


def test_merge_is_idempotent(spark, table):
    src = spark.createDataFrame([(5, 50, "a"), (5, 50, "a")], SCHEMA)
    merge_upsert(spark, table, SCHEMA, ["part"], src, ["id", "part"])
    once = read(spark, table)
    merge_upsert(spark, table, SCHEMA, ["part"], src, ["id", "part"])
    assert read(spark, table) == once


def test_update_touches_only_matching_partition(spark, table):
    b_files = files(table, "b")
    update_where(spark, table, SCHEMA, ["part"], F.col("id") == 1, {"value": F.lit(0)})
    assert read(spark, table) == [(1, "a", 0), (2, "a", None), (3, "b", 30)]
    assert files(table, "b") == b_files


def test_delete_keeps_null_condition_and_drops_empty_partition(spark, table):
    delete_where(spark, table, SCHEMA, ["part"], F.col("value") > 5)
    assert read(spark, table) == [(2, "a", None)]
    assert files(table, "b") is None
    name = f"t_{abs(hash(table))}"
    create_table(spark, name, table, SCHEMA, ["part"])
    recover_partitions(spark, name)
    assert [tuple(r) for r in spark.table(quote_ident(name)).select("id", "part", "value").collect()] == [(2, "a", None)]


def test_compact_keeps_rows_and_reduces_files(spark, tmp_root):
    path = f"{tmp_root}/small"
    rows = [(i, i % 7, "a" if i % 2 else "b") for i in range(200)]
    write_files(spark.createDataFrame(rows, SCHEMA).repartition(8), "parquet", path, "overwrite",
                partition_by=["part"], max_records_per_file=5)
    before_a = len(files(path, "a"))
    compact(spark, path, SCHEMA, ["part"])
    assert len(files(path, "a")) <= before_a and len(files(path, "a")) >= 1
    assert sorted(tuple(r) for r in spark.read.schema(SCHEMA).parquet(path).collect()) == sorted(rows)


def test_update_into_another_partition_keeps_its_rows(spark, table):
    update_where(spark, table, SCHEMA, ["part"], F.col("id") == 1, {"part": F.lit("b")})
    assert read(spark, table) == [(1, "b", 10), (2, "a", None), (3, "b", 30)]


def test_null_partition_can_be_emptied(spark, tmp_root):
    path = f"{tmp_root}/nulls"
    rows = [(1, 10, None), (2, 20, None), (3, 30, "b")]
    write_files(spark.createDataFrame(rows, SCHEMA), "parquet", path, "overwrite", partition_by=["part"])
    update_where(spark, path, SCHEMA, ["part"], F.col("id") == 1, {"value": F.lit(11)})
    assert read(spark, path) == [(1, None, 11), (2, None, 20), (3, "b", 30)]
    assert delete_where(spark, path, SCHEMA, ["part"], F.col("id") < 3) == [{"part": None}]
    assert read(spark, path) == [(3, "b", 30)]


def test_only_touched_folders_are_read(spark, table):
    for name in files(table, "b"):  # a file that cannot be read shows whether it is opened
        with open(os.path.join(table.replace("file:", ""), "part=b", name), "wb") as f:
            f.write(b"made unreadable for this test")
    merge_upsert(spark, table, SCHEMA, ["part"], spark.createDataFrame([(1, 12, "a")], SCHEMA), ["id", "part"])
    assert read(spark, f"{table}/part=a") == [(1, None, 12), (2, None, None)]


def test_changes_that_match_nothing(spark, table):
    assert delete_where(spark, table, SCHEMA, ["part"], F.col("id") == 99) == []
    emptied = delete_where(spark, table, SCHEMA, ["part"], F.lit(True))
    assert sorted(k["part"] for k in emptied) == ["a", "b"]
    assert not spark.read.schema(SCHEMA).parquet(table).count()


def test_replaced_partitions_hold_only_the_new_rows(spark, table):
    rows = spark.createDataFrame([(9, 90, "a")], SCHEMA)
    replaced = spark.createDataFrame([("a",), ("b",)], "part string")
    assert replace_partitions(spark, table, SCHEMA, ["part"], rows, replaced) == [{"part": "b"}]
    assert read(spark, table) == [(9, "a", 90)]
