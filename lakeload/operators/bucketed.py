"""A current table of sale lines that merges batches without moving its own rows.

The table is bucketed by line key within each sale month.  A merge deals only the batch's
rows out into the same buckets; each task then joins one bucket of the touched months with its
share of the batch and writes that bucket again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.columns import LINE_KEY
from lakeload.operators.current import CURRENT_COLUMNS, latest_per_key, standard_lines, with_period
from lakeload.operators.mutate import clear_partitions
from lakeload.operators.tables import quote_ident
from lakeload.session import fresh_dir, job_session

PERIOD = ["vl_year", "vl_month"]
STORED = [*CURRENT_COLUMNS, *PERIOD]

#: A merge holds one bucket of the touched months in a task: some 600 MB for this many lines.
LINES_PER_BUCKET = 1_000_000


def bucket_count(landing: DataFrame, lines_per_bucket: int = LINES_PER_BUCKET, least: int = 8) -> int:
    """Buckets for a table of these lines, so that a bucket stays the same size however many there are."""
    return max(least, -(-landing.count() // lines_per_bucket))


def create(spark: SparkSession, landing: DataFrame, name: str, path: str, buckets: int) -> None:
    """Creates table ``name`` at ``path`` from landed batches; an ambiguous batch fails first."""
    lines = with_period(latest_per_key(standard_lines(landing))).select(*STORED)
    (lines.repartition(buckets, *LINE_KEY).write.partitionBy(*PERIOD).bucketBy(buckets, *LINE_KEY).sortBy(*LINE_KEY)
     .option("path", path).saveAsTable(quote_ident(name)))


def merged(table: DataFrame, changes: DataFrame, buckets: int) -> DataFrame:
    """The table's rows after ``changes`` (last row of each line key, ``control`` D to remove it)."""
    new = changes.select(*LINE_KEY, F.struct("control", *STORED).alias("new")).repartition(buckets, *LINE_KEY)
    old = table.select(*LINE_KEY, F.struct(*STORED).alias("old"))
    values = [F.when(F.col("new").isNotNull(), F.col("new")[c]).otherwise(F.col("old")[c]).alias(c) for c in STORED]
    return old.join(new.hint("merge"), LINE_KEY, "full").where("new IS NULL OR new.control <> 'D'").select(*values)


def merge(spark: SparkSession, landing: DataFrame, name: str, path: str, buckets: int) -> None:
    """Applies landed batches, all later than those in the table, to the sale months they touch.

    A merge that failed can be run again: applying a batch twice gives the same rows.
    """
    session, staged = job_session(spark), fresh_dir(spark, "batch-winners")
    with_period(latest_per_key(standard_lines(landing), keep_deletes=True)).select("control", *STORED).write.parquet(staged)
    changes = session.read.parquet(staged)
    months = [(r.vl_year, r.vl_month) for r in changes.select(*PERIOD).distinct().collect()]
    if not months:
        return
    touched = F.lit(False)
    for year in sorted({y for y, _ in months}):
        touched |= (F.col("vl_year") == year) & F.col("vl_month").isin([m for y, m in months if y == year])
    rows = merged(session.table(quote_ident(name)).where(touched), changes, buckets)
    rows.write.insertInto(quote_ident(name), overwrite=True)
    session.catalog.refreshTable(quote_ident(name))
    left = {tuple(r) for r in session.table(quote_ident(name)).where(touched).join(changes, LINE_KEY, "left_anti").select(*PERIOD)
            .union(changes.where("control <> 'D'").select(*PERIOD)).distinct().collect()}
    schema = session.table(quote_ident(name)).schema
    clear_partitions(spark, path, schema, PERIOD, [dict(zip(PERIOD, m, strict=True)) for m in months if m not in left])
    spark.catalog.refreshTable(quote_ident(name))
