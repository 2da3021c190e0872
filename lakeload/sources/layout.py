"""Tenant, batch and period folder layouts of the lake, and scans scoped to them.

Raw data:   ``<root>/<table>/nm_retail=<tenant>/vl_year=<y>/vl_month=<m>/``
Landing:    ``<root>/<table>/nm_part_id=<day>/nm_retail=<tenant>/nm_process_id=<id>/``
Tables:     ``<root>/<table>/<tenant folder>/`` (a load may opt out of the tenant folder)

A scoped scan starts at the tenant's or batch's own folder, so other tenants' files
are never listed or read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.paths import path_month, path_year, require_tenant
from lakeload.sources.files import read_files

# Characters Spark escapes as %XX in partition folder names: ASCII control characters
# 0x01-0x1F and 0x7F, and the following punctuation.
ESCAPED_PUNCTUATION = '"#%\'*/:=?\\{[]^'


def escape_value(value: object) -> str:
    """A partition value as Spark writes it in a ``key=value`` folder name."""
    out = []
    for ch in str(value):
        code = ord(ch)
        if (0x01 <= code <= 0x1F) or code == 0x7F or ch in ESCAPED_PUNCTUATION:
            out.append(f"%{code:02X}")
        else:
            out.append(ch)
    return "".join(out)


def partition_path(root: str, **keys: object) -> str:
    """``root/k1=v1/k2=v2...`` with values escaped as Spark does."""
    segs = [f"{k}={escape_value(v)}" for k, v in keys.items()]
    return "/".join([root.rstrip("/"), *segs])


def tenant_dir(root: str, table: str, tenant: str) -> str:
    return partition_path(f"{root.rstrip('/')}/{table}", nm_retail=require_tenant(tenant))


def batch_dir(root: str, table: str, part_id: str, tenant: str, process_id: str) -> str:
    return partition_path(f"{root.rstrip('/')}/{table}", nm_part_id=part_id,
                          nm_retail=require_tenant(tenant), nm_process_id=process_id)


def table_dir(root: str, table: str, tenant_folder: str | None = None,
              ignore_tenant_folder: bool = False) -> str:
    """A table's location, per tenant unless the load opts out (shared tables)."""
    base = f"{root.rstrip('/')}/{table}"
    if ignore_tenant_folder or tenant_folder is None:
        return base
    return f"{base}/{tenant_folder}"


def read_tenant_slice(spark: SparkSession, root: str, table: str, tenant: str,
                      schema: T.StructType | str | None = None, fmt: str = "parquet",
                      with_period: bool = True, keep_keys: bool = False) -> DataFrame:
    """All files under one tenant's folder, period columns taken from each file's path.

    The scan lists only ``nm_retail=<tenant>``.  Files in folders without a period
    (such as a ``legacy`` folder) are included with NULL year and month.  With
    ``keep_keys`` the tenant is added as a string column.
    """
    reader = spark.read.format(fmt).option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(tenant_dir(root, table, tenant))
    if with_period:
        path = F.col("_metadata.file_path")
        df = df.withColumns({"vl_year": path_year(path), "vl_month": path_month(path)})
    if keep_keys:
        df = df.withColumn("nm_retail", F.lit(str(tenant)))
    return df


def read_delivery_batch(spark: SparkSession, root: str, table: str, part_id: str, tenant: str,
                        process_id: str, fmt: str = "parquet",
                        schema: T.StructType | str | None = None,
                        keep_keys: bool = False) -> DataFrame:
    """One landed batch; with ``keep_keys`` the three folder keys become string columns."""
    path = batch_dir(root, table, part_id, tenant, process_id)
    df = read_files(spark, fmt, path, schema=schema)
    if keep_keys:
        df = df.withColumns({"nm_part_id": F.lit(str(part_id)), "nm_retail": F.lit(str(tenant)),
                             "nm_process_id": F.lit(str(process_id))})
    return df
