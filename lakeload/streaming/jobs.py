"""Streaming jobs: distinct landed lines, running tenant-month totals, hourly statuses.

Every job is a Structured Streaming query with a checkpoint, so a restart resumes
from the saved progress.  Sinks are written per micro-batch with ``foreachBatch`` in
ways that make a replayed batch harmless:

* distinct lines: a batch appends only rows not already in the table (compared with the
  stored rows of the delivery days the batch holds), so a replay adds nothing;
* running totals: the aggregation's state holds one row per tenant-month; each batch
  writes the groups it changed to its own ``batch_id`` partition of a changelog, and
  readers take each group's latest row;
* hourly statuses: each message's earliest delivery is stored for as long as a repeat may
  come; each batch's deliveries and count changes go to their own ``batch_id`` partitions,
  replaced on replay, and the changes are summed when read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeload.functions.columns import month_of, year_of
from lakeload.operators.mutate import replace_partitions
from lakeload.sinks.writers import write_files
from lakeload.sources import fs


def distinct_lines_sink(spark: SparkSession, target: str, partition_col: str = "nm_part_id"):
    """A ``foreachBatch`` function appending a batch's rows not yet in ``target``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates()
        if fs.exists(spark, target):
            # The batch's own days, one value per folder, as literals: other folders stay closed.
            days = [r[0] for r in rows.select(partition_col).distinct().collect()]
            part = F.col(partition_col)
            inside = part.isin([d for d in days if d is not None])
            existing = spark.read.schema(batch.schema).parquet(target).where(
                inside | part.isNull() if None in days else inside)
            rows = new_rows(batch, existing)
        write_files(rows, "parquet", target, "append", partition_by=[partition_col])

    return write


def new_rows(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """The distinct rows of ``batch`` that ``existing`` doesn't hold; NULLs count as equal.

    One grouping drops repeats within the batch and those of stored rows, so each row is
    shuffled once for both.
    """
    both = batch.withColumn("_new", F.lit(True)).unionByName(existing.withColumn("_new", F.lit(False)))
    return both.groupBy(*batch.columns).agg(F.bool_and("_new").alias("_new")).where("_new").drop("_new")


def stream_distinct_lines(stream: DataFrame, target: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Appends distinct landed lines from a stream to an append-only table."""
    spark = stream.sparkSession
    writer = (stream.writeStream.foreachBatch(distinct_lines_sink(spark, target))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


TOTALS_KEYS = ["nm_retail", "vl_year", "vl_month"]


#: After this many batches the changelog is rewritten to one row per group.
COMPACT_EVERY = 50


def totals_sink(target: str, compact_every: int = COMPACT_EVERY):
    """A ``foreachBatch`` function storing the groups a batch changed as a changelog.

    Each batch's updated rows go to their own ``batch_id`` partition (one small write
    per batch, replaced if the batch is replayed); readers take each group's row from
    the latest batch.  Every ``compact_every`` batches the rows that are still the latest
    move to the partition of the batch before, and older partitions are emptied; that
    batch is complete, so no replay can touch them.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id and batch_id % compact_every == 0 and fs.exists(spark, target):
            log = spark.read.schema(TOTALS_SCHEMA).parquet(target).where(F.col("batch_id") < batch_id)
            latest = _latest(log).withColumn("batch_id", F.lit(batch_id - 1).cast("long"))
            replace_partitions(spark, target, TOTALS_SCHEMA, ["batch_id"], latest, log.select("batch_id"))
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_files(rows, "parquet", target, "overwrite", partition_by=["batch_id"])

    return write


def stream_tenant_month_totals(stream: DataFrame, target: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Running rows and quantity per tenant and sale month; late rows update their month."""
    totals = (stream.where(F.col("dt_sale").isNotNull())
              .groupBy("nm_retail", year_of("dt_sale").alias("vl_year"),
                       month_of("dt_sale").alias("vl_month"))
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.coalesce(F.sum("vl_quantity_sold"), F.lit(0)).alias("quantity")))
    writer = (totals.writeStream.outputMode("update").foreachBatch(totals_sink(target))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


TOTALS_SCHEMA = T.StructType([
    T.StructField("nm_retail", T.StringType()), T.StructField("vl_year", T.IntegerType()),
    T.StructField("vl_month", T.IntegerType()), T.StructField("n_rows", T.LongType()),
    T.StructField("quantity", T.LongType()), T.StructField("batch_id", T.LongType()),
])


def read_totals(spark: SparkSession, target: str) -> DataFrame:
    """The current totals: each group's row from the latest batch that changed it."""
    return _latest(spark.read.schema(TOTALS_SCHEMA).parquet(target))


def _latest(log: DataFrame) -> DataFrame:
    latest = log.groupBy(*TOTALS_KEYS).agg(
        F.max_by(F.struct("n_rows", "quantity"), "batch_id").alias("t"))
    return latest.select(*TOTALS_KEYS, "t.n_rows", "t.quantity")


LATENESS = dt.timedelta(days=3)
HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("ds_topic", T.StringType()),
    T.StructField("n_messages", T.LongType()), T.StructField("batch_id", T.LongType()),
])
FIRSTS_SCHEMA = T.StructType([
    T.StructField("ds_topic", T.StringType()), T.StructField("ds_value", T.StringType()),
    T.StructField("ts_kafka", T.TimestampNTZType()), T.StructField("nr_offset", T.LongType()),
    T.StructField("ts_before", T.TimestampNTZType()), T.StructField("batch_id", T.LongType()),
])


def hourly_sink(target: str, compact_every: int = COMPACT_EVERY):
    """A ``foreachBatch`` function storing a batch's hourly count changes under its batch id.

    The first delivery of each message is kept beside the counts, under the batch that
    brought it.  A message counts in the hour of its first delivery; when an earlier copy
    arrives later, the count moves to that copy's hour.  Every ``compact_every`` batches the
    deliveries that can still meet a repeat move to the batch before, and the others go.
    """
    firsts = f"{target}/_state/firsts"
    message, delivery = ["ds_topic", "ds_value"], F.struct("ts_kafka", "nr_offset")

    def stored(spark: SparkSession) -> DataFrame:
        if not fs.exists(spark, firsts):
            return spark.createDataFrame([], FIRSTS_SCHEMA)
        return spark.read.schema(FIRSTS_SCHEMA).parquet(firsts)

    def since(time: dt.datetime):
        return F.col("ts_kafka") >= F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*message, F.col("ts_kafka").cast("timestamp_ntz").alias("ts_kafka"),
                            F.col("nr_offset").cast("long").alias("nr_offset"))
        known = stored(spark).where(F.col("batch_id") < batch_id)
        newest = known.agg(F.max("ts_kafka")).first()[0]
        if newest is not None:
            rows, live = rows.where(since(newest - LATENESS)), since(newest - 2 * LATENESS)
            if batch_id % compact_every == 0:
                replace_partitions(spark, firsts, FIRSTS_SCHEMA, ["batch_id"],
                                   known.where(live).withColumn("batch_id", F.lit(batch_id - 1).cast("long")), known.select("batch_id"))
            known = stored(spark).where((F.col("batch_id") < batch_id) & live)
        both = (rows.select(*message, delivery.alias("new"), F.lit(None).alias("old"))
                .unionByName(known.select(*message, F.lit(None).alias("new"), delivery.alias("old")))
                .groupBy(*message).agg(F.min("new").alias("new"), F.min("old").alias("old")))
        earlier = both.where("new IS NOT NULL AND (old IS NULL OR new < old)").select(
            *message, "new.*", F.col("old.ts_kafka").alias("ts_before"), F.lit(batch_id).cast("long").alias("batch_id"))
        write_files(earlier, "parquet", firsts, "overwrite", partition_by=["batch_id"])

        moves = F.array(F.struct(F.col("ts_kafka").alias("ts"), F.lit(1).alias("n")),
                        F.struct(F.col("ts_before").alias("ts"), F.lit(-1).alias("n")))
        counts = (stored(spark).where(F.col("batch_id") == batch_id).select("ds_topic", "batch_id", F.explode(moves).alias("m"))
                  .where("m.ts IS NOT NULL")
                  .groupBy(F.date_trunc("hour", "m.ts").cast("timestamp_ntz").alias("window_start"), "ds_topic", "batch_id")
                  .agg(F.sum("m.n").alias("n_messages")))
        write_files(counts.select(*HOURLY_SCHEMA.fieldNames()), "parquet", target, "overwrite", partition_by=["batch_id"])

    return write


def stream_status_hourly(stream: DataFrame, target: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Status messages per hour of message time and topic, repeated deliveries dropped.

    A repeat is a delivery with the same topic and value as another; only the earliest
    (by message time, then offset) counts, also when it arrives after a later copy.
    Messages more than three days behind the latest message of earlier batches are late
    and dropped, which bounds the deliveries kept.
    """
    writer = (stream.writeStream.foreachBatch(hourly_sink(target))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hourly(spark: SparkSession, target: str) -> DataFrame:
    """Final hourly counts: the per-batch count changes summed."""
    return (spark.read.schema(HOURLY_SCHEMA).parquet(target)
            .groupBy("window_start", "ds_topic").agg(F.sum("n_messages").alias("n_messages"))
            .where(F.col("n_messages") > 0))
