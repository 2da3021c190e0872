"""Tenant and period read from paths: typed, exact, never an error."""

import pytest
from pyspark.sql import functions as F

from lakeload.functions.paths import path_month, path_tenant, path_year, period_filter, require_tenant

# Made-up object keys for the test.
PATHS = [
    "lake://b/raw/sellout/nm_retail=acme/vl_year=2021/vl_month=07/part-0.parquet",
    "lake://b/raw/sellout/nm_retail=acme2/vl_year=2021/vl_month=1/part-1.parquet",
    "lake://b/raw/sellout/nm_retail=007/vl_year=2022/vl_month=10/part-2.parquet",
    "lake://b/raw/sellout/nm_retail=7/vl_year=2022/vl_month=1/part-3.parquet",
    "lake://b/raw/sellout/nm_retail=mercado%20central/legacy/part-4.parquet",
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_path_keys(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(p,) for p in PATHS], "p string")
        got = [tuple(r) for r in df.select(path_tenant("p"), path_year("p"), path_month("p")).collect()]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == [("acme", 2021, 7), ("acme2", 2021, 1), ("007", 2022, 10), ("7", 2022, 1),
                   ("mercado central", None, None)]


def test_period_filter_is_typed(spark):
    df = spark.createDataFrame([(2021, 1), (2021, 10), (2022, 1), (None, None)], "vl_year int, vl_month int")
    assert df.where(period_filter(month=1)).count() == 2
    assert df.where(period_filter(year=2021, month=1)).count() == 1
    assert df.where(period_filter()).count() == 4


def test_empty_tenant_rejected():
    with pytest.raises(ValueError):
        require_tenant("")
    with pytest.raises(ValueError):
        require_tenant(None)


def test_tenant_equality_not_substring(spark):
    df = spark.createDataFrame([(p,) for p in PATHS], "p string").select(path_tenant("p").alias("t"))
    assert df.where(F.col("t") == "acme").count() == 1
    assert df.where(F.col("t") == "7").count() == 1
