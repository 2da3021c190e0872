"""Row numbers, for operators that must tell rows apart whatever their ids are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.session import fresh_dir


def numbered(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as ``row`` (a struct of all columns), each with a ``number`` of its own.

    A row delivered again, equal in all columns, is left out.  The rows are stored once, so
    every later read sees the same numbers.
    """
    spark = docs.sparkSession
    path, again = fresh_dir(spark, "numbered-rows"), fresh_dir(spark, "repeated-rows")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    docs.select(F.monotonically_increasing_id().alias("number"), row.alias("row"),
                F.md5(F.to_json(row)).alias("content")).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    firsts = rows.groupBy("content").agg(F.min("number").alias("first"), F.count("*").alias("n")).filter("n > 1")
    (rows.select("number", "content").join(firsts, "content").filter("number > first").select("number")
     .write.parquet(again))
    return rows.select("number", "row").join(spark.read.parquet(again), "number", "left_anti")
