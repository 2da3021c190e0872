"""File sinks: partitioned layout, save modes, row caps and lossless CSV."""

import os

import pytest
from pyspark.sql import types as T
from lakeload.sinks.writers import LOSSLESS_CSV, write_files
from lakeload.sources.files import read_files


def test_partitioned_append_to_empty_target_has_no_root_files(spark, tmp_root):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id long, part string")
    path = f"{tmp_root}/p"
    write_files(df, "csv", path, "append", options={"header": True}, partition_by=["part"])
    root = path.replace("file:", "")
    assert not [f for f in os.listdir(root) if f.endswith(".csv")]
    assert spark.read.option("header", True).csv(path).count() == 3


@pytest.mark.parametrize("mode, expected", [
    ("append", [1, 2]), ("overwrite", [2]), ("ignore", [1]),
])
def test_save_modes(spark, tmp_root, mode, expected):
    path = f"{tmp_root}/{mode}"
    write_files(spark.createDataFrame([(1,)], "id long"), "parquet", path, "errorifexists")
    write_files(spark.createDataFrame([(2,)], "id long"), "parquet", path, mode)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == expected


def test_errorifexists_raises(spark, tmp_root):
    path = f"{tmp_root}/e"
    write_files(spark.createDataFrame([(1,)], "id long"), "parquet", path)
    with pytest.raises(Exception):
        write_files(spark.createDataFrame([(2,)], "id long"), "parquet", path, "errorifexists")


def test_unknown_mode_and_format_rejected(spark, tmp_root):
    df = spark.createDataFrame([(1,)], "id long")
    with pytest.raises(ValueError):
        write_files(df, "parquet", f"{tmp_root}/x", "upsert")
    with pytest.raises(ValueError):
        write_files(df, "xlsx", f"{tmp_root}/x", "append")


def test_row_cap_per_file(spark, tmp_root):
    path = f"{tmp_root}/cap"
    write_files(spark.range(2500).coalesce(1), "parquet", path, max_records_per_file=1000)
    counts = [r["count"] for r in spark.read.parquet(path).groupBy("_metadata.file_name").count().collect()]
    assert sorted(counts) == [500, 1000, 1000]


def test_csv_round_trip_is_lossless(spark, tmp_root):
    # Made-up text with spaces, quotes, separators, line breaks and non-ASCII letters.
    schema = T.StructType([T.StructField("s", T.StringType()), T.StructField("n", T.DecimalType(18, 2)),
                           T.StructField("ts", T.TimestampNTZType())])
    import datetime as dt
    import decimal
    rows = [("  padded  ", decimal.Decimal("1.50"), dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
            ("", None, None), (None, decimal.Decimal("-0.01"), dt.datetime(2023, 1, 1)),
            ('semi;colon "quoted"\nnew line', decimal.Decimal("10.00"), None), ("café ção", None, None)]
    df = spark.createDataFrame(rows, schema)
    path = f"{tmp_root}/csv"
    opts = {**LOSSLESS_CSV, "sep": ";"}
    write_files(df, "csv", path, options=opts)
    back = read_files(spark, "csv", path, options=opts, schema=schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_table_log_folder_refused_as_parquet(spark, tmp_root):
    path = f"{tmp_root}/tbl"
    spark.range(3).write.parquet(path)
    os.makedirs(os.path.join(path.replace("file:", ""), "_delta_log"))
    with pytest.raises(ValueError):
        read_files(spark, "delta", path)


def test_new_partitioned_table_is_committed_whole(spark, tmp_root):
    # Spark marks success only where it commits a whole table, not partition by partition.
    path = f"{tmp_root}/new"
    write_files(spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string"), "parquet", path, "overwrite", partition_by=["p"])
    assert os.path.exists(f"{path}/_SUCCESS".replace("file:", ""))
    write_files(spark.createDataFrame([(3, "b")], "v int, p string"), "parquet", path, "overwrite", partition_by=["p"])
    assert sorted((r.v, r.p) for r in spark.read.parquet(path).collect()) == [(1, "a"), (3, "b")]
