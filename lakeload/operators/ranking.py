"""A total order over a whole table with running sums, without one task that sees all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.session import fresh_dir


def running_totals(df: DataFrame, order: Sequence[Column], value: str) -> tuple[DataFrame, object]:
    """``df`` with each row's place and the sum of ``value`` over the rows before it, and the whole sum.

    ``order`` must leave no ties.  Rows are dealt into ranges of that order and stored, so that
    ranges stay as they are; each range adds up its own rows, and only one count and one sum of
    each come together to tell where the next one begins.  Adds ``pos`` (from 1) and ``before``.
    A NULL value adds nothing.  The whole sum is None if there is nothing to add.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "ordered-ranges")
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranges = spark.read.parquet(path)
    kind = ranges.schema[value].dataType
    total, rows, starts = None, 0, []
    for r in ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("s")).orderBy("_range").collect():
        starts.append((r["_range"], rows, total))
        rows += r.n
        total = r.s if total is None else total + (r.s or 0)
    wide = ranges.select(F.sum(value).alias("s")).schema["s"].dataType.simpleString()
    start = spark.createDataFrame(starts, f"_range int, _rows long, _sum {wide}")
    within = Window.partitionBy("_range").orderBy(*order)
    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    nothing = F.lit(0).cast(kind)
    return (ranges.withColumns({"pos": F.row_number().over(within), "before": F.coalesce(F.sum(value).over(earlier), nothing)})
            .join(start, "_range")
            .withColumns({"pos": F.col("pos") + F.col("_rows"), "before": F.col("before") + F.coalesce("_sum", nothing)})
            .drop("_range", "_rows", "_sum")), total
