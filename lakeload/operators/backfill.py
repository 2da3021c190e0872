"""History backfill: one tenant's raw history files into that tenant's table.

Raw files carry their period only in their path (``.../vl_year=<y>/vl_month=<m>/``).
The backfill selects the tenant's rows by typed equality on the tenant and period
read from each row's file path (``acme`` never takes ``acme2``; month 1 never takes
10), pads the rows to the table schema with typed NULLs for missing control columns,
creates the table if absent, and writes everything in one write.

``append`` adds the rows, as a first load does; ``replace_periods`` replaces each
period it loads and leaves the others' files untouched, so reruns and restarts after
a stop never duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.paths import (file_name, parent_dir, path_month, path_tenant, path_year, period_filter,
                                      require_tenant)
from lakeload.operators.tables import create_table, pad_to_schema, recover_partitions
from lakeload.sinks.writers import write_files
from lakeload.sources.layout import tenant_dir

# The schema of a tenant's sell-out table; vl_year and vl_month are partition columns.
TENANT_TABLE_SCHEMA = T.StructType([
    T.StructField("cd_store", T.StringType()),
    T.StructField("cd_product", T.StringType()),
    T.StructField("dt_sale", T.DateType()),
    T.StructField("nr_ticket", T.StringType()),
    T.StructField("nr_item", T.IntegerType()),
    T.StructField("vl_quantity_sold", T.LongType()),
    T.StructField("vl_gross_amount", T.DecimalType(18, 2)),
    T.StructField("vl_discount", T.DecimalType(18, 2)),
    T.StructField("cd_update_control", T.StringType()),
    T.StructField("vl_quantity_sold_not_null", T.LongType()),
    T.StructField("vl_year", T.IntegerType()),
    T.StructField("vl_month", T.IntegerType()),
])
PERIOD_COLUMNS = ["vl_year", "vl_month"]
MODES = ("append", "replace_periods")


def with_path_keys(raw: DataFrame, path: str | Column = "ds_file_path") -> DataFrame:
    """Adds the tenant, year and month read from each row's file path."""
    p = F.col(path) if isinstance(path, str) else path
    return raw.withColumns({"nm_retail": path_tenant(p), "vl_year": path_year(p),
                            "vl_month": path_month(p)})


def select_tenant_period(keyed: DataFrame, tenant: str, year: int | None = None,
                         month: int | None = None) -> DataFrame:
    """One tenant's rows, optionally one year and/or month, by typed equality."""
    return keyed.where((F.col("nm_retail") == F.lit(require_tenant(tenant)))
                       & period_filter(year, month))


def shape_history(keyed: DataFrame, schema: T.StructType = TENANT_TABLE_SCHEMA) -> DataFrame:
    """History rows in the table's column order and types; absent columns NULL."""
    return pad_to_schema(keyed, schema)


def backfill(spark: SparkSession, raw: DataFrame, table_path: str, tenant: str,
             year: int | None = None, month: int | None = None, mode: str = "append",
             table_name: str | None = None, path: str | Column = "ds_file_path") -> DataFrame:
    """Loads one tenant's history into its table in one write; returns the rows written.

    ``raw`` is the history with a file-path column (for files read by Spark, pass
    ``path=F.col("_metadata.file_path")``).  With ``table_name`` the table is also
    created in the catalog if absent, and its partitions registered.
    """
    return _load(spark, with_path_keys(raw, path), table_path, tenant, year, month, mode, table_name)


def _load(spark: SparkSession, keyed: DataFrame, table_path: str, tenant: str, year: int | None,
          month: int | None, mode: str, table_name: str | None) -> DataFrame:
    if mode not in MODES:
        raise ValueError(f"unknown backfill mode {mode!r}; expected one of {MODES}")
    rows = shape_history(select_tenant_period(keyed, tenant, year, month))
    if table_name is not None:
        create_table(spark, table_name, table_path, TENANT_TABLE_SCHEMA, PERIOD_COLUMNS)
    write_files(rows, "parquet", table_path, "append" if mode == "append" else "overwrite",
                partition_by=PERIOD_COLUMNS)
    if table_name is not None:
        recover_partitions(spark, table_name)
    return spark.read.schema(TENANT_TABLE_SCHEMA).parquet(table_path)


def backfill_from_tree(spark: SparkSession, raw_root: str, table: str, table_path: str, tenant: str,
                       schema: T.StructType, year: int | None = None, month: int | None = None,
                       mode: str = "append", table_name: str | None = None) -> DataFrame:
    """:func:`backfill` reading only the tenant's folder of a raw tree (``nm_retail=<t>``).

    ``schema`` is the raw files' data schema.  Other tenants' folders are never
    listed; each row's period comes from the path of its file.
    """
    raw = (spark.read.schema(schema).option("recursiveFileLookup", "true")
           .parquet(tenant_dir(raw_root, table, require_tenant(tenant))))
    # The tenant is fixed by the folder read; only the period comes from each path.
    keyed = with_path_keys(raw, F.col("_metadata.file_path")).withColumn("nm_retail", F.lit(tenant))
    return _load(spark, keyed, table_path, tenant, year, month, mode, table_name)


def backfill_from_folders(spark: SparkSession, folders: list[str], table_path: str, tenant: str,
                          schema: T.StructType, year: int | None = None, month: int | None = None,
                          mode: str = "append", table_name: str | None = None) -> DataFrame:
    """:func:`backfill` over a list of data folders (for example from a folder roll-up).

    All folders are read by one scan and loaded by one write; tenant and period come
    from each file's path, so folders of other tenants or periods in the list are
    filtered out by typed equality.
    """
    raw = (spark.read.schema(schema).option("recursiveFileLookup", "true")
           .parquet(*dict.fromkeys(folders)))
    return backfill(spark, raw, table_path, tenant, year, month, mode, table_name,
                    path=F.col("_metadata.file_path"))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` with its size, listed by Spark's tasks; contents stay unread."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select(F.col("path").alias("ds_key"), F.col("length").alias("nr_size_bytes")))


def backfill_from_storage(spark: SparkSession, root: str, table_path: str, tenant: str, schema: T.StructType,
                          year: int | None = None, month: int | None = None, mode: str = "append",
                          table_name: str | None = None) -> DataFrame:
    """:func:`backfill` over what storage holds: list, select, roll up to folders, load in one write.

    Only data files (``part-...``) of the tenant and period count.  No such file is an error.
    """
    k = F.col("ds_key")
    files = select_tenant_period(with_path_keys(list_files(spark, root), k).where(file_name(k).startswith("part-")),
                                 tenant, year, month)
    folders = [r.ds_dir for r in files.select(parent_dir(k).alias("ds_dir")).distinct().collect()]
    if not folders:
        raise FileNotFoundError(f"no data files of tenant {tenant!r} under {root}")
    return backfill_from_folders(spark, folders, table_path, tenant, schema, year, month, mode, table_name)
