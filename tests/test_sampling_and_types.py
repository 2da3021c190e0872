"""Samples that do not depend on how a scan is split, distinct-count sketches, and type changes on append."""

import pytest
from pyspark.sql import functions as F

from lakeload.operators.tables import append_evolving, read_evolving
from lakeload.queries.analytics import approx_distinct_tickets, audit_sample_lines


def test_sample_is_the_same_under_two_split_sizes(spark, sf01):
    key, samples = "spark.sql.files.maxPartitionBytes", []
    for size in ("128m", "64k"):
        spark.conf.set(key, size)
        try:
            samples.append(sorted(map(str, audit_sample_lines(spark, sf01).collect())))
        finally:
            spark.conf.unset(key)
    assert samples[0] and samples[0] == samples[1]


def test_distinct_estimate_of_a_large_group(spark, tmp_root):
    rows = spark.range(100_000).select(
        F.lit("acme").alias("nm_retail"), F.lit("1").alias("cd_store"), F.to_date(F.lit("2023-01-02")).alias("dt_sale"),
        F.col("id").cast("string").alias("nr_ticket"), (F.col("id") % 500).cast("string").alias("cd_product"))
    rows.write.parquet(f"{tmp_root}/sellout_landing.parquet")
    got = approx_distinct_tickets(spark, tmp_root).first()
    assert abs(got.tickets - 100_000) <= 5_000 and got.products == 500


def test_appends_widen_only(spark, tmp_root):
    path = f"{tmp_root}/t"
    append_evolving(spark, spark.createDataFrame([(1, 1.5)], "n long, x double"), path)
    append_evolving(spark, spark.createDataFrame([(2, 2)], "n int, extra int"), path)
    assert sorted((r.n, r.x, r.extra) for r in read_evolving(spark, path).collect()) == [(1, 1.5, None), (2, None, 2)]
    with pytest.raises(TypeError):
        append_evolving(spark, spark.createDataFrame([(2 ** 60,)], "x long"), path)
