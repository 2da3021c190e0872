"""History backfill: exact tenant and period selection, padding, rerun safety."""

import pytest
from pyspark.sql import types as T

from lakeload.operators.backfill import backfill, backfill_from_storage
from lakeload.sources.layout import partition_path

RAW = T.StructType([T.StructField("ds_file_path", T.StringType()), T.StructField("cd_store", T.StringType()),
                    T.StructField("cd_update_control", T.StringType())])
# Made-up raw file paths and rows for the test.
BASE = "lake://b/raw/sellout"
ROWS = [(f"{BASE}/nm_retail=acme/vl_year=2021/vl_month=1/part-0", "s1", "I"),
        (f"{BASE}/nm_retail=acme/vl_year=2021/vl_month=10/part-0", "s2", None),
        (f"{BASE}/nm_retail=acme/vl_year=2022/vl_month=01/part-0", "s3", None),
        (f"{BASE}/nm_retail=acme2/vl_year=2021/vl_month=1/part-0", "s4", None),
        (f"{BASE}/nm_retail=acme/legacy/part-0", "s5", None)]


def stores(df):
    return sorted(r.cd_store for r in df.collect())


def test_typed_selection_and_padding(spark, tmp_root):
    raw = spark.createDataFrame(ROWS, RAW)
    out = backfill(spark, raw, f"{tmp_root}/a", "acme", month=1)
    assert stores(out) == ["s1", "s3"]
    row = out.where("cd_store = 's1'").first()
    assert row.cd_update_control == "I" and row.vl_quantity_sold_not_null is None
    assert dict(out.dtypes)["vl_quantity_sold_not_null"] == "bigint"


def test_rows_without_period_only_without_filters(spark, tmp_root):
    raw = spark.createDataFrame(ROWS, RAW)
    assert stores(backfill(spark, raw, f"{tmp_root}/b", "acme")) == ["s1", "s2", "s3", "s5"]


def test_append_twice_doubles_replace_periods_does_not(spark, tmp_root):
    raw = spark.createDataFrame(ROWS, RAW)
    backfill(spark, raw, f"{tmp_root}/c", "acme")
    assert len(stores(backfill(spark, raw, f"{tmp_root}/c", "acme"))) == 8
    backfill(spark, raw, f"{tmp_root}/d", "acme", year=2021, mode="replace_periods")
    backfill(spark, raw, f"{tmp_root}/d", "acme", mode="replace_periods")
    assert stores(backfill(spark, raw, f"{tmp_root}/d", "acme", mode="replace_periods")) == \
        ["s1", "s2", "s3", "s5"]


def test_tenant_required(spark, tmp_root):
    with pytest.raises(ValueError):
        backfill(spark, spark.createDataFrame(ROWS, RAW), f"{tmp_root}/e", "")


def test_backfill_from_tree_reads_only_the_tenant_folder(spark, tmp_root):
    from lakeload.operators.backfill import backfill_from_tree
    from lakeload.sources.layout import partition_path
    root = f"{tmp_root}/raw"
    schema = T.StructType([T.StructField("cd_store", T.StringType())])
    for tenant, year, month, store in [("acme", 2021, "07", "a1"), ("acme", 2021, "7", "a2"),
                                       ("acme2", 2021, "07", "x"), ("mercado central", 2022, "1", "m")]:
        spark.createDataFrame([(store,)], schema).write.mode("append").parquet(
            partition_path(f"{root}/sellout", nm_retail=tenant, vl_year=year, vl_month=month))
    out = backfill_from_tree(spark, root, "sellout", f"{tmp_root}/t", "acme", schema, month=7)
    assert sorted((r.cd_store, r.vl_year, r.vl_month) for r in out.collect()) == [
        ("a1", 2021, 7), ("a2", 2021, 7)]
    spaced = backfill_from_tree(spark, root, "sellout", f"{tmp_root}/m", "mercado central", schema)
    assert [r.cd_store for r in spaced.collect()] == ["m"]


def test_backfill_from_folders_is_one_scan_with_typed_selection(spark, tmp_root):
    from lakeload.operators.backfill import backfill_from_folders
    from lakeload.sources.layout import partition_path
    schema = T.StructType([T.StructField("cd_store", T.StringType())])
    folders = []
    for tenant, month, store in [("acme", "1", "a"), ("acme", "10", "b"), ("acme2", "1", "c")]:
        folder = partition_path(f"{tmp_root}/raw", nm_retail=tenant, vl_year=2021, vl_month=month)
        spark.createDataFrame([(store,)], schema).write.parquet(folder)
        folders.append(folder)
    out = backfill_from_folders(spark, folders + folders[:1], f"{tmp_root}/t", "acme", schema, month=1)
    assert [(r.cd_store, r.vl_month) for r in out.collect()] == [("a", 1)]


def test_backfill_from_storage_lists_selects_and_loads_once(spark, tmp_root):
    schema = T.StructType([T.StructField("cd_store", T.StringType())])
    for tenant, month, store in [("mercado central", "1", "a"), ("mercado central", "10", "b"), ("mercado", "1", "c")]:
        spark.createDataFrame([(store,)], schema).write.parquet(
            partition_path(f"{tmp_root}/raw", nm_retail=tenant, vl_year=2021, vl_month=month))
    out = backfill_from_storage(spark, f"{tmp_root}/raw", f"{tmp_root}/t", "mercado central", schema, month=1)
    assert [(r.cd_store, r.vl_month) for r in out.collect()] == [("a", 1)]
    with pytest.raises(FileNotFoundError):
        backfill_from_storage(spark, f"{tmp_root}/raw", f"{tmp_root}/u", "nobody", schema)
