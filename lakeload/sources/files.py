"""File scans: CSV, JSON, Parquet and tables, by path, by path list and by layout.

Every reader is lazy: filters and projections applied later reach the scan
(``PushedFilters``, ``ReadSchema``, ``PartitionFilters`` in the plan).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeload.sources import fs

FILE_FORMATS = ("csv", "json", "parquet")
TABLE_FORMATS = ("delta",)
ALL_FORMATS = FILE_FORMATS + TABLE_FORMATS


def _options(options: Mapping | None) -> dict[str, str]:
    """Reader and writer options as strings; booleans in Spark's spelling."""
    out = {}
    for k, v in (options or {}).items():
        out[str(k)] = str(v).lower() if isinstance(v, bool) else str(v)
    return out


def resolve_format(fmt: str, table_format: str = "parquet") -> str:
    """The Spark source name for a spec format; ``delta`` means the run's table format."""
    f = str(fmt).lower()
    if f not in ALL_FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {ALL_FORMATS}")
    return table_format if f in TABLE_FORMATS else f


def read_files(spark: SparkSession, fmt: str, paths: str | Iterable[str],
               options: Mapping | None = None, schema: T.StructType | str | None = None,
               base_path: str | None = None, table_format: str = "parquet") -> DataFrame:
    """Reads CSV, JSON, Parquet or a table at one or more paths.

    ``options`` are forwarded to the reader for every format.  ``schema`` (a
    ``StructType`` or DDL text) skips inference and fixes the types of partition
    columns too, so that a tenant folder ``007`` stays the string ``007``.  A path
    holding a ``_delta_log`` folder is refused when tables are plain Parquet, since
    reading its files directly would bring back superseded rows.
    """
    source = resolve_format(fmt, table_format)
    plist = [paths] if isinstance(paths, str) else list(dict.fromkeys(paths))
    if str(fmt).lower() in TABLE_FORMATS and source == "parquet":
        for p in plist:
            if fs.is_table_log_dir(spark, p):
                raise ValueError(f"{p} holds a transaction log; it cannot be read as Parquet")
    reader = spark.read.format(source).options(**_options(options))
    if schema is not None:
        reader = reader.schema(schema)
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    return reader.load(plist if len(plist) != 1 else plist[0])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def base_of(paths: Iterable[str]) -> str:
    """The prefix before the first ``key=value`` segment of the first path."""
    first = next(iter(paths))
    parts = first.rstrip("/").split("/")
    for i, seg in enumerate(parts):
        if "=" in seg:
            return "/".join(parts[:i])
    return "/".join(parts[:-1])


def read_partition_list(spark: SparkSession, paths: Iterable[str], base_path: str | None = None,
                        schema: T.StructType | str | None = None, fmt: str = "parquet") -> DataFrame:
    """Reads listed partition folders as one view, keeping the partition columns.

    ``base_path`` defaults to the prefix before the first ``key=`` segment.  A folder
    listed twice is read once.
    """
    plist = list(dict.fromkeys(p.rstrip("/") for p in paths))
    if not plist:
        raise ValueError("no paths to read")
    return read_files(spark, fmt, plist, schema=schema, base_path=base_path or base_of(plist))


def read_file_list(spark: SparkSession, paths: Iterable[str], fmt: str = "parquet",
                   schema: T.StructType | str | None = None) -> DataFrame:
    """Reads listed files or leaf folders as one view, without partition columns."""
    plist = list(dict.fromkeys(paths))
    if not plist:
        raise ValueError("no paths to read")
    reader = spark.read.format(fmt).option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(plist)


def read_existing_partitions(spark: SparkSession, paths: Iterable[str], schema: T.StructType,
                             base_path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """As :func:`read_partition_list`, skipping folders that do not exist.

    When none exists the result is empty with ``schema``.
    """
    plist = list(dict.fromkeys(p.rstrip("/") for p in paths))
    present = [p for p in plist if fs.exists(spark, p)]
    if not present:
        return spark.createDataFrame([], schema)
    return read_partition_list(spark, present, base_path=base_path or base_of(plist),
                               schema=schema, fmt=fmt)
