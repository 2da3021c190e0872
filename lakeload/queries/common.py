"""Helpers shared by the query jobs: table access and the current-lines view."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from lakeload.operators.current import current_lines
from lakeload.sources.files import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder by name."""
    return read_table(spark, data_dir, name)


def current(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Current sale lines over every landed batch (see :mod:`lakeload.operators.current`).

    Reports resolve a batch holding two rows for one key to the greatest row rather
    than failing; merges into tables pass ``strict=True``.
    """
    return current_lines(table(spark, data_dir, "sellout_landing"), strict=strict)


def sql_text(name: str) -> str:
    """SQL shipped with the library in ``lakeload/queries/sql/<name>``."""
    return resources.files("lakeload.queries").joinpath("sql", name).read_text(encoding="utf-8")


# Current sale lines in portable SQL (Spark and DuckDB), over a view ``sellout_landing``:
# the reference form of the merge, for testing the jobs against DuckDB.
_CURRENT_LINES_TEMPLATE = """
current_lines AS (
  SELECT nm_retail, cd_store, cd_product, dt_sale, nr_ticket, nr_item,
         vl_quantity_sold, vl_gross_amount, vl_discount, nm_process_id
  FROM (
    SELECT nm_retail, trim(cd_store) AS cd_store, trim(cd_product) AS cd_product, dt_sale,
           nr_ticket, nr_item, vl_quantity_sold, vl_gross_amount, vl_discount, nm_process_id,
           coalesce(upper(trim(cd_update_control)), 'I') AS control,
           row_number() OVER (PARTITION BY nm_retail, trim(cd_store), dt_sale, nr_ticket, nr_item
                              ORDER BY ts_extracted DESC, nm_process_id DESC, nm_part_id DESC,
                                       trim(cd_product) DESC NULLS LAST,
                                       vl_quantity_sold DESC NULLS LAST,
                                       vl_gross_amount DESC NULLS LAST,
                                       vl_discount DESC NULLS LAST,
                                       coalesce(upper(trim(cd_update_control)), 'I') DESC) AS rn
    FROM sellout_landing
    WHERE dt_sale IS NOT NULL
  ) ranked
  WHERE rn = 1 AND control <> 'D'
)
"""


def current_lines_sql(source: str = "sellout_landing", name: str = "current_lines") -> str:
    """The current-lines CTE over another relation (a view name or a parenthesised query)."""
    return (_CURRENT_LINES_TEMPLATE.replace("FROM sellout_landing", f"FROM {source}")
            .replace("current_lines AS (", f"{name} AS (", 1))


CURRENT_LINES_SQL = current_lines_sql()
