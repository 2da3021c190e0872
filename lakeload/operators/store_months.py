"""Store-month totals kept up to date from the changes that each delivery batch makes.

The state is a folder of tables that only grow: the versions of each sale line, by how much every
batch changed the number of a store-month's current lines with each ticket and product, and the
totals after every batch.  A run takes the batches after each tenant's watermark.  It finds the
version that each new row replaces, turns every old row into a loss and every new one into a gain,
and adds those up in batch order.  A distinct count moves when the number of lines with a value
leaves or reaches zero.  Any number of batches is one set of windows, never a loop.

All of a sale line, and all that a store-month counts, belongs to one store-month.  So rows are
shuffled by store-month, once for the lines and once for the counts, and every grouping and
window after that works within its task.

A run writes under its own ``run`` folder and counts once the state file names it; one that
stopped midway is not read and its batches come again with the next.  :func:`merge_runs` keeps
the number of runs small.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions.columns import LINE_KEY, month_of, year_of
from lakeload.operators.current import standard_lines
from lakeload.sinks.writers import write_files
from lakeload.sources import fs

STORE_MONTH = ["nm_retail", "cd_store", "vl_period"]
BATCH = ["ts_extracted", "nm_process_id"]
SHOWN = ["n_lines", "n_tickets", "n_products", "quantity", "amount", "returns"]

_VALUES = "cd_product string, vl_quantity_sold long, vl_gross_amount decimal(18,2), control string"
_SUMS = ["n_lines", "n_tickets", "n_products", "quantity_sum", "quantities", "amount_sum", "amounts", "returns"]
_LINE_SUMS = "n_lines long, quantity_sum long, quantities long, amount_sum decimal(28,2), amounts long, returns long"
_SCHEMAS = {
    "lines": f"nm_retail string, cd_store string, dt_sale date, nr_ticket string, nr_item int, {_VALUES}, "
             f"ts_extracted timestamp_ntz, nm_process_id string, old struct<{_VALUES}>",
    "values": "nm_retail string, cd_store string, ts_extracted timestamp_ntz, nm_process_id string, kind string, value string, "
              f"n long, step int, {_LINE_SUMS}",
    "totals": "nm_retail string, cd_store string, ts_extracted timestamp_ntz, nm_process_id string, n_lines long, n_tickets long, "
              "n_products long, quantity_sum long, quantities long, amount_sum decimal(28,2), amounts long, returns long, changed boolean",
}


def _state(spark: SparkSession, root: str) -> dict:
    return json.loads(fs.read_text(spark, f"{root}/_state/runs.json") or '{"runs": [], "marks": {}}')


def _read(spark: SparkSession, root: str, name: str, runs: list[str], periods: list[int] | None = None) -> DataFrame:
    """Rows that finished runs wrote, of the given months only."""
    schema = f"{_SCHEMAS[name]}, run string, vl_period int"
    if not runs:
        return spark.createDataFrame([], schema).drop("run")
    rows = spark.read.schema(schema).parquet(f"{root}/{name}").where(F.col("run").isin(runs))
    return (rows if periods is None else rows.where(F.col("vl_period").isin(periods))).drop("run")


def _new_batches(landing: DataFrame, marks: dict) -> DataFrame:
    batch = F.struct(*BATCH)
    known = [x for tenant, (ts, process) in marks.items() for x in (F.lit(tenant), F.struct(
        F.lit(ts).cast("timestamp_ntz").alias(BATCH[0]), F.lit(process).alias(BATCH[1])))]
    return landing.where(F.coalesce(batch > F.create_map(*known)[F.col("nm_retail")], F.lit(True))) if known else landing


#: A task sorts its rows several times over, so this bounds its memory.
ROWS_PER_TASK = 250_000


def _by_store_month(rows: DataFrame) -> DataFrame:
    """Each store-month in one task, and few months in a task, so that it writes few folders."""
    return rows.repartitionByRange(rows.count() // ROWS_PER_TASK + 1, "vl_period", "nm_retail", "cd_store")


def _write(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").partitionBy("vl_period").parquet(path)


def _with_replaced(new: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per line and batch of ``new``, with the version it replaces (``old``, NULL if none)."""
    order = ["nm_part_id", "cd_product", "vl_quantity_sold", "vl_gross_amount", "vl_discount", "control"]
    versions = new.withColumn("is_new", F.lit(True)).unionByName(
        stored.drop("old").withColumn("is_new", F.lit(False)), allowMissingColumns=True)
    line = [*LINE_KEY, "vl_period"]
    history = Window.partitionBy(*line).orderBy("is_new", *[F.asc_nulls_first(c) for c in BATCH])
    return (_by_store_month(versions).groupBy(*line, *BATCH, "is_new").agg(F.max(F.struct(*order)).alias("row"))
            .select(*line, *BATCH, "is_new", "row.cd_product", "row.vl_quantity_sold", "row.vl_gross_amount", "row.control")
            .withColumn("old", F.lag(F.struct("cd_product", "vl_quantity_sold", "vl_gross_amount", "control")).over(history))
            .where("is_new").drop("is_new"))


def _changes(lines: DataFrame) -> DataFrame:
    """A loss for each current line that a batch replaces or removes, and a gain for each it brings."""
    row = F.struct("cd_product", "vl_quantity_sold", "vl_gross_amount", "control")
    signed = F.array(F.struct(F.lit(-1).alias("n"), F.col("old").alias("row")), F.struct(F.lit(1).alias("n"), row.alias("row")))
    return (lines.select(*STORE_MONTH, *BATCH, "nr_ticket", F.explode(signed).alias("change"))
            .where("change.row IS NOT NULL AND change.row.control <> 'D'")
            .select(*STORE_MONTH, *BATCH, "nr_ticket", F.col("change.n").cast("long").alias("n"), "change.row.cd_product",
                    "change.row.vl_quantity_sold", "change.row.vl_gross_amount"))


def _counted(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """What each batch changes in a store-month: the lines with each ticket and product, and the sums.

    ``step`` is 1 where a batch brings the first line with a value and -1 where it takes the
    last.  The sums stand in a row of their own, of kind ``line``.
    """
    held = stored.where("kind <> 'line'").select(
        *STORE_MONTH, "n", F.when(F.col("kind") == "ticket", F.col("value")).alias("nr_ticket"),
        F.when(F.col("kind") == "product", F.col("value")).alias("cd_product"))
    n, quantity, amount = F.col("n"), F.col("v.quantity"), F.col("v.amount")

    def entry(kind: str, value: Column, *measures: Column) -> Column:
        q, a = measures or (F.lit(None), F.lit(None))
        return F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"), q.cast("long").alias("quantity"),
                        a.cast("decimal(18,2)").alias("amount"))

    entries = F.array(entry("ticket", F.col("nr_ticket")), entry("product", F.col("cd_product")),
                      entry("line", F.lit(None), F.col("vl_quantity_sold"), F.col("vl_gross_amount")))
    group = [*STORE_MONTH, "kind", "value"]
    in_order = Window.partitionBy(*group).orderBy(*[F.asc_nulls_first(c) for c in BATCH])
    after = _so_far("n", in_order)
    return (_by_store_month(changes.unionByName(held, allowMissingColumns=True))
            .select(*STORE_MONTH, *BATCH, "n", F.explode(entries).alias("v"))
            .where("v.value IS NOT NULL OR (v.kind = 'line' AND ts_extracted IS NOT NULL)")
            .groupBy(*STORE_MONTH, *BATCH, "v.kind", "v.value")
            .agg(F.sum(n).alias("n"), F.sum(n * quantity).alias("quantity_sum"), F.sum(F.when(quantity.isNotNull(), n)).alias("quantities"),
                 F.sum(F.when(n > 0, amount).otherwise(-amount)).cast("decimal(28,2)").alias("amount_sum"),
                 F.sum(F.when(amount.isNotNull(), n)).alias("amounts"), F.sum(F.when(quantity < 0, n)).alias("returns"))
            .withColumn("step", (after > 0).cast("int") - (after - n > 0).cast("int"))
            .where("ts_extracted IS NOT NULL AND (n <> 0 OR kind = 'line')")
            .withColumn("n_lines", F.when(F.col("kind") == "line", n)))


def _so_far(column: str, window) -> Column:
    return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0))


def apply_batches(spark: SparkSession, landing: DataFrame, root: str) -> int:
    """Brings the totals under ``root`` up to date with the batches of ``landing`` not applied yet.

    Batches of a tenant must arrive in order of extraction time, then process id.  Where a
    batch holds different rows for a line, the greatest stands.  Returns the number of batches
    applied.
    """
    state = _state(spark, root)
    new = _new_batches(landing, state["marks"])
    period = (year_of("dt_sale") * 100 + month_of("dt_sale")).alias("vl_period")
    tops = new.groupBy("nm_retail").agg(F.max(F.struct(*BATCH)).alias("last"), F.count_distinct(*BATCH).alias("n"),
                                        F.collect_set(period).alias("periods")).collect()
    if not tops:
        return 0
    run, runs = uuid.uuid4().hex, state["runs"]
    periods = sorted({p for r in tops for p in r.periods})

    lines = standard_lines(new).select("*", period)
    _write(_with_replaced(lines, _read(spark, root, "lines", runs, periods)), f"{root}/lines/run={run}")
    changes = _changes(_read(spark, root, "lines", [run]))
    _write(_counted(changes, _read(spark, root, "values", runs, periods)), f"{root}/values/run={run}")

    place = [*STORE_MONTH, *BATCH]
    steps = _read(spark, root, "values", [run]).groupBy(*place).agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("step"))).alias(f"n_{k}s") for k in ("ticket", "product")],
        *[F.sum(c).cast("decimal(28,2)" if c == "amount_sum" else "long").alias(c) for c in _SUMS if c not in ("n_tickets", "n_products")])
    before = (_read(spark, root, "totals", runs, periods).join(steps.select(*STORE_MONTH).distinct(), STORE_MONTH, "left_semi")
              .groupBy(*STORE_MONTH).agg(F.max_by(F.struct(*_SUMS), F.struct(*BATCH)).alias("t")).select(*STORE_MONTH, "t.*"))
    by_batch = Window.partitionBy(*STORE_MONTH).orderBy(*[F.asc_nulls_first(c) for c in BATCH])
    totals = (steps.unionByName(before, allowMissingColumns=True)
              .withColumns({c: _so_far(c, by_batch) for c in _SUMS}).withColumn("shown", F.struct(*shown_totals())))
    nothing = F.struct(*[F.lit(None if c in ("quantity", "amount") else 0).cast(t).alias(c) for c, t in zip(
        SHOWN, ("long", "long", "long", "long", "decimal(28,2)", "long"), strict=True)])
    earlier = F.when(F.row_number().over(by_batch) == 1, nothing).otherwise(F.lag("shown").over(by_batch))
    totals = (totals.withColumn("changed", ~F.col("shown").eqNullSafe(earlier)).where(F.col("ts_extracted").isNotNull())
              .select(*place, *[F.col(c).cast("decimal(28,2)" if c == "amount_sum" else "long").alias(c) for c in _SUMS], "changed"))
    write_files(totals, "parquet", f"{root}/totals/run={run}", "overwrite", partition_by=["vl_period"])
    marks = state["marks"] | {r.nm_retail: (r["last"].ts_extracted.isoformat(sep=" "), r["last"].nm_process_id) for r in tops}
    fs.write_text(spark, f"{root}/_state/runs.json", json.dumps({"runs": [*runs, run], "marks": marks}))
    return sum(r.n for r in tops)


def merge_runs(spark: SparkSession, root: str) -> int:
    """Brings what all finished runs under ``root`` wrote into one run; returns how many there were.

    Of each line only the last version stays, unless that removes the line, and counts of
    values are summed up, so that later batches look up less.  The log of totals is the same
    as before.  The earlier runs' folders are no longer read and may be removed by the owner
    of ``root``.
    """
    state = _state(spark, root)
    runs = state["runs"]
    if len(runs) < 2:
        return len(runs)
    run = uuid.uuid4().hex
    lines = _read(spark, root, "lines", runs)
    others = [c for c in lines.columns if c not in (*LINE_KEY, "vl_period", "old")]
    lines = (lines.groupBy(*LINE_KEY, "vl_period").agg(F.max_by(F.struct(*others), F.struct(*BATCH)).alias("row"))
             .where("row.control <> 'D'").select(*LINE_KEY, "vl_period", "row.*"))
    values = (_read(spark, root, "values", runs).where("kind <> 'line'").groupBy(*STORE_MONTH, "kind", "value")
              .agg(F.sum("n").alias("n")).where("n <> 0"))
    for name, rows in (("lines", lines), ("values", values), ("totals", _read(spark, root, "totals", runs))):
        write_files(rows, "parquet", f"{root}/{name}/run={run}", "overwrite", partition_by=["vl_period"])
    fs.write_text(spark, f"{root}/_state/runs.json", json.dumps(state | {"runs": [run]}))
    return len(runs)


def shown_totals() -> list[Column]:
    """The six totals from the stored sums; a sum of no values at all is NULL."""
    return [F.col("n_lines").cast("long").alias("n_lines"), F.col("n_tickets").cast("long").alias("n_tickets"),
            F.col("n_products").cast("long").alias("n_products"),
            F.when(F.col("quantities") > 0, F.col("quantity_sum").cast("long")).alias("quantity"),
            F.when(F.col("amounts") > 0, F.col("amount_sum").cast("decimal(28,2)")).alias("amount"),
            F.col("returns").cast("long").alias("returns")]


def totals_log(spark: SparkSession, root: str) -> DataFrame:
    """Every total that a batch changed, as it stood after that batch."""
    rows = _read(spark, root, "totals", _state(spark, root)["runs"]).where("changed")
    return rows.select("nm_retail", *BATCH, "cd_store", F.floor(F.col("vl_period") / 100).cast("int").alias("vl_year"),
                       (F.col("vl_period") % 100).alias("vl_month"), *shown_totals())
