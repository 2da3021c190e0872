"""Scoped scans over a small folder tree (made-up rows)."""

import pytest
from pyspark.sql import types as T
from lakeload.sinks.writers import write_files
from lakeload.sources.files import read_existing_partitions, read_file_list, read_partition_list
from lakeload.sources.layout import batch_dir, partition_path, read_delivery_batch, read_tenant_slice

DATA = T.StructType([T.StructField("v", T.LongType())])
TREE = T.StructType([*DATA.fields, T.StructField("nm_retail", T.StringType()),
                     T.StructField("vl_year", T.IntegerType()), T.StructField("vl_month", T.IntegerType())])


@pytest.fixture
def tree(spark, tmp_root):
    rows = [(1, "007", 2021, 1), (2, "007", 2021, 2), (3, "7", 2021, 1), (4, "acme", 2022, 12),
            (5, "acme2", 2022, 12), (6, "007", None, None)]
    df = spark.createDataFrame(rows, "v long, nm_retail string, vl_year int, vl_month int")
    write_files(df, "parquet", f"{tmp_root}/raw/sellout", partition_by=["nm_retail", "vl_year", "vl_month"])
    return tmp_root


def test_tenant_slice_lists_only_its_folder(spark, tree):
    df = read_tenant_slice(spark, tree, "raw/sellout", "007", schema=DATA)
    assert sorted((r.v, r.vl_year, r.vl_month) for r in df.collect()) == [(1, 2021, 1), (2, 2021, 2), (6, None, None)]
    files = df.inputFiles()
    assert files and all("/nm_retail=007/" in f for f in files)


def test_partition_list_keeps_typed_keys_and_reads_duplicates_once(spark, tree):
    base = f"{tree}/raw/sellout"
    p = partition_path(base, nm_retail="007", vl_year=2021, vl_month=1)
    df = read_partition_list(spark, [p, p + "/", partition_path(base, nm_retail="acme", vl_year=2022, vl_month=12)],
                             schema=TREE)
    assert sorted(tuple(r) for r in df.collect()) == [(1, "007", 2021, 1), (4, "acme", 2022, 12)]


def test_existing_partitions_skip_missing_and_empty_is_typed(spark, tree):
    base = f"{tree}/raw/sellout"
    got = read_existing_partitions(spark, [partition_path(base, nm_retail="7", vl_year=2021, vl_month=1),
                                           partition_path(base, nm_retail="7", vl_year=2030, vl_month=1)], TREE)
    assert [tuple(r) for r in got.collect()] == [(3, "7", 2021, 1)]
    none = read_existing_partitions(spark, [partition_path(base, nm_retail="x", vl_year=1, vl_month=1)], TREE)
    assert none.count() == 0 and none.schema == TREE


def test_file_list_has_no_partition_columns(spark, tree):
    base = f"{tree}/raw/sellout"
    p = partition_path(base, nm_retail="acme2", vl_year=2022, vl_month=12)
    df = read_file_list(spark, [p, p])
    assert df.columns == ["v"] and [r.v for r in df.collect()] == [5]


def test_delivery_batch_with_and_without_keys(spark, tmp_root):
    # Made-up batch keys, one with a space in the tenant name.
    df = spark.createDataFrame([(1, "20240101", "mercado central", "0001"), (2, "20240101", "acme", "0002")],
                               "v long, nm_part_id string, nm_retail string, nm_process_id string")
    write_files(df, "parquet", f"{tmp_root}/landing/sellout", partition_by=["nm_part_id", "nm_retail", "nm_process_id"])
    plain = read_delivery_batch(spark, tmp_root, "landing/sellout", "20240101", "mercado central", "0001", schema=DATA)
    assert [tuple(r) for r in plain.collect()] == [(1,)]
    keyed = read_delivery_batch(spark, tmp_root, "landing/sellout", "20240101", "mercado central", "0001",
                                schema=DATA, keep_keys=True)
    assert [tuple(r) for r in keyed.collect()] == [(1, "20240101", "mercado central", "0001")]
    assert batch_dir("r", "t", "d", "a/b", "p").endswith("nm_retail=a%2Fb/nm_process_id=p")
