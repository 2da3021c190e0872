"""Column expressions shared by the sell-out jobs.

All are built-in Spark expressions, so they stay inside whole-stage code generation,
and all use ``try_*`` forms where input may be malformed, so that they give NULL
rather than an error whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The natural key of a sale line, once the store code is trimmed.
LINE_KEY = ["nm_retail", "cd_store", "dt_sale", "nr_ticket", "nr_item"]

# The three folder keys of a landed delivery batch, outermost first.
BATCH_KEYS = ["nm_part_id", "nm_retail", "nm_process_id"]

# Control codes of a sale line: insert, update, delete.
CONTROL_CODES = ["I", "U", "D"]


def control_code(col: str | Column = "cd_update_control") -> Column:
    """Upper-cased, trimmed control code; a NULL code means an insert (``I``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.upper(F.trim(c)), F.lit("I"))


def line_type(quantity: str | Column = "vl_quantity_sold") -> Column:
    """``return``, ``sale``, ``zero`` or ``unknown`` from the sold quantity's sign."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return (F.when(q < 0, "return").when(q > 0, "sale").when(q == 0, "zero")
            .otherwise("unknown"))


def year_of(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c).cast("int")


def month_of(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.month(c).cast("int")


def part_id_date(col: str | Column = "nm_part_id") -> Column:
    """A delivery day folder value (``yyyyMMdd``) as a date; NULL if malformed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(F.try_to_timestamp(c, F.lit("yyyyMMdd")))


def zero_sum(col: str | Column) -> Column:
    """Sum ignoring NULL, 0 when there is nothing to add."""
    return F.coalesce(F.sum(col), F.lit(0))
