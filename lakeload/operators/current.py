"""Current sale lines: landed batches merged in delivery order.

Every landed row belongs to a delivery batch (part id, tenant, process id).  A line is
keyed by tenant, trimmed store code, sale day, ticket and item.  Batches apply in
order of extraction time, then process id: for each key the row of the last batch
holding it wins, and a winning delete code removes the line.  Exact repeats count
once; two *different* rows for one key in one batch make the merge ambiguous, and the
job fails before anything is written.

The merge is one window per line key, ordered by (extraction time, process id, part
id) descending: the first row wins.  So rows are shuffled once, by line key.  The strict
merge finds an ambiguous batch in the same window, where its different rows for a key are
neighbours; reports let Spark keep one row per key and task before the shuffle (a partial
window group limit).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.columns import LINE_KEY, control_code, month_of, year_of

# Columns of the current table of sale lines, in order.
CURRENT_COLUMNS = ["nm_retail", "cd_store", "cd_product", "dt_sale", "nr_ticket", "nr_item",
                   "vl_quantity_sold", "vl_gross_amount", "vl_discount", "nm_process_id"]

_VALUES = ["cd_product", "vl_quantity_sold", "vl_gross_amount", "vl_discount", "control"]
_ORDER = ["ts_extracted", "nm_process_id", "nm_part_id"]


def standard_lines(landing: DataFrame) -> DataFrame:
    """Landing rows with a sale day, keyed and standardised, batch columns kept."""
    return landing.where(F.col("dt_sale").isNotNull()).select(
        "nm_retail",
        F.trim("cd_store").alias("cd_store"),
        "dt_sale", "nr_ticket", "nr_item",
        F.trim("cd_product").alias("cd_product"),
        "vl_quantity_sold", "vl_gross_amount", "vl_discount",
        control_code().alias("control"),
        *_ORDER,
    )


def ambiguity_error(key_cols: list[str]) -> Column:
    """An expression that fails the job, naming the first offending key it meets."""
    return F.raise_error(F.concat(
        F.lit("ambiguous batch: different rows for line key "),
        F.to_json(F.struct(*key_cols))))


def latest_per_key(lines: DataFrame, key: list[str] | None = None,
                   keep_deletes: bool = False, strict: bool = True) -> DataFrame:
    """The winning row per key among standardised lines (see module docstring).

    ``strict`` fails the job when one batch holds different rows for a key; that is
    what merges into tables use.  Without it, such a tie goes to the greatest row
    (by product, quantity, amount, discount, code, NULL lowest), which is
    deterministic; read-only reports use that.  With ``keep_deletes`` the winning
    delete rows stay (``control = 'D'``), which an incremental merge needs to remove
    lines from an existing table.
    """
    key = key or LINE_KEY
    cols = [*key, *_ORDER, *_VALUES]
    order = [*[F.col(c).desc() for c in _ORDER], *[F.col(c).desc_nulls_last() for c in _VALUES]]
    w = Window.partitionBy(*key).orderBy(*order)
    rank = F.row_number().over(w)
    ranked = lines.select(*cols, rank.alias("_rn"))
    if strict:
        # Copies of a row are neighbours in this order, and so are different rows of a batch.
        # Single columns are compared, since structs of them would be shuffled along.
        same_batch, same_values = (reduce(and_, [F.lag(c).over(w).eqNullSafe(F.col(c)) for c in some])
                                   for some in (_ORDER, _VALUES))
        ambiguous = (rank > 1) & same_batch & ~same_values
        ranked = (lines.select(*cols, rank.alias("_rn"), ambiguous.alias("_ambiguous"))
                  .withColumn("_rn", F.when(F.col("_ambiguous"), ambiguity_error(key)).otherwise(F.col("_rn"))))
    # Without the check, the first-row filter lets Spark keep one row per key in each task before
    # the shuffle (a partial window group limit), which also collapses copies.
    out = ranked.where(F.col("_rn") == 1).drop("_rn", "_ambiguous")
    if not keep_deletes:
        out = out.where(F.col("control") != "D")
    return out


def current_lines(landing: DataFrame, strict: bool = True) -> DataFrame:
    """One row per surviving line key, in :data:`CURRENT_COLUMNS` order."""
    return latest_per_key(standard_lines(landing), strict=strict).select(*CURRENT_COLUMNS)


def with_period(df: DataFrame, date_col: str = "dt_sale") -> DataFrame:
    """Adds integer ``vl_year`` and ``vl_month`` of a date column."""
    return df.withColumns({"vl_year": year_of(date_col), "vl_month": month_of(date_col)})
