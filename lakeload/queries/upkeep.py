"""Tables and summaries that new deliveries only add to: bucketed lines, totals, reach sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.columns import month_of, year_of
from lakeload.operators import bucketed, store_months
from lakeload.operators.current import CURRENT_COLUMNS
from lakeload.queries.common import table
from lakeload.session import fresh_dir

CUTOFF = "2024-01-01 00:00:00"


def _split(spark: SparkSession, data_dir: str, cutoff: str) -> tuple[DataFrame, DataFrame]:
    landing = table(spark, data_dir, "sellout_landing")
    late = F.col("ts_extracted") >= F.lit(cutoff).cast("timestamp_ntz")
    return landing.where(~late), landing.where(late)


def current_lines_bucketed(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, buckets: int | None = None) -> DataFrame:
    """Current sale lines in a bucketed table, built from early batches and merged with later ones.

    By default the number of buckets grows with the table, since a task holds one bucket of the
    touched months.
    """
    first, later = _split(spark, data_dir, cutoff)
    buckets = buckets or bucketed.bucket_count(table(spark, data_dir, "sellout_landing"))
    path = f"{fresh_dir(spark, 'current_lines_bucketed')}/lines"
    name = f"current_lines_{path.rsplit('-', 1)[-1].split('/')[0]}"
    bucketed.create(spark, first, name, path, buckets)
    bucketed.merge(spark, later, name, path, buckets)
    return spark.table(name).select(*CURRENT_COLUMNS)


def store_month_deltas(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Every store-month total that a batch changed, as it stood after the batch.

    The totals are kept in a stored table: early batches fill it, later ones update it from
    their own changes.
    """
    root = fresh_dir(spark, "store_month_deltas")
    for batches in _split(spark, data_dir, cutoff):
        store_months.apply_batches(spark, batches, root)
    return store_months.totals_log(spark, root)


# ---------------------------------------------------------------- reach

#: Two to this power registers in a sketch: estimates are within 1% for two rows in three.
SKETCH_BITS = 14


def add_daily_reach(landing: DataFrame, stores: DataFrame, path: str) -> None:
    """Adds a summary of each delivery day in ``landing`` to those under ``path``.

    A summary holds, for each tenant, sale month and channel, sketches of the day's distinct
    tickets and products.  Adding a day again changes no answer.
    """
    lines = landing.where(F.col("dt_sale").isNotNull()).withColumn("cd_store", F.trim("cd_store"))
    channels = (stores.groupBy("nm_retail", F.trim("cd_store").alias("cd_store"))
                .agg(F.min_by("nm_channel", "store_id").alias("nm_channel")))
    (lines.join(channels, ["nm_retail", "cd_store"], "left")
     .groupBy("nm_part_id", "nm_retail", year_of("dt_sale").alias("vl_year"), month_of("dt_sale").alias("vl_month"),
              F.coalesce("nm_channel", F.lit("unknown")).alias("nm_channel"))
     .agg(F.hll_sketch_agg(F.xxhash64("nm_retail", "cd_store", "dt_sale", "nr_ticket"), SKETCH_BITS).alias("tickets"),
          F.hll_sketch_agg(F.trim("cd_product"), SKETCH_BITS).alias("products"))
     .write.mode("append").parquet(path))


def reach_cube(summaries: DataFrame) -> DataFrame:
    """Distinct tickets and products for every mix of tenant, month and channel; NULL means all."""
    def merge(rows):
        return rows.agg(F.hll_union_agg("tickets").alias("tickets"), F.hll_union_agg("products").alias("products"))

    months = merge(summaries.groupBy("nm_retail", F.struct("vl_year", "vl_month").alias("month"), "nm_channel"))
    return merge(months.cube("nm_retail", "month", "nm_channel")).select(
        "nm_retail", "month.vl_year", "month.vl_month", "nm_channel",
        F.hll_sketch_estimate("tickets").alias("tickets"), F.hll_sketch_estimate("products").alias("products"))


def ticket_reach_cube(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Approximate reach for every mix of tenant, month and channel, from stored daily summaries."""
    path, stores = f"{fresh_dir(spark, 'ticket_reach_cube')}/days", table(spark, data_dir, "stores")
    for days in _split(spark, data_dir, cutoff):
        add_daily_reach(days, stores, path)
    return reach_cube(spark.read.parquet(path))
