"""Tables on the lake: create or attach per tenant, pad to a schema, evolve on append.

Tables are partitioned Parquet folders, optionally registered in the catalog as
external tables.  Partitions written by path (by any job) become visible through the
catalog after ``RECOVER PARTITIONS``, which :func:`create_table` runs on create and
attach alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.sinks.writers import write_files
from lakeload.sources import fs


def quote_ident(name: str) -> str:
    """A catalog identifier in back-quotes (back-quotes inside are doubled)."""
    return "`" + name.replace("`", "``") + "`"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def create_table(spark: SparkSession, name: str, location: str, schema: T.StructType,
                 partition_by: Sequence[str] = (), fmt: str = "parquet", register: bool = True) -> None:
    """Creates an external table at ``location`` if absent, else attaches to it.

    Partition columns must be fields of ``schema``; they are stored in folders.  Either
    way the partitions already present under ``location`` are registered (unless
    ``register`` is false).
    """
    cols = [f for f in schema.fields if f.name not in partition_by]
    parts = [schema[p] for p in partition_by]
    ordered = T.StructType(cols + parts)
    ddl = f"CREATE TABLE IF NOT EXISTS {quote_ident(name)} ({_ddl(ordered)}) USING {fmt}"
    if partition_by:
        ddl += " PARTITIONED BY (" + ", ".join(quote_ident(p) for p in partition_by) + ")"
    fs.make_dirs(spark, location)
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(ddl + f" LOCATION '{escaped_location}'")
    if partition_by and register:
        spark.sql(f"ALTER TABLE {quote_ident(name)} RECOVER PARTITIONS")


def recover_partitions(spark: SparkSession, name: str) -> None:
    spark.sql(f"ALTER TABLE {quote_ident(name)} RECOVER PARTITIONS")


def pad_to_schema(df: DataFrame, schema: T.StructType, extra: dict[str, Column] | None = None) -> DataFrame:
    """``df`` shaped to ``schema``: columns in its order and types, missing ones NULL.

    Columns the source has keep their values (cast to the target type); only absent
    columns become typed NULLs.  ``extra`` supplies expressions for named columns.
    """
    extra = extra or {}
    have = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in extra:
            expr = extra[f.name]
        elif f.name in have:
            expr = F.col(f.name)
        else:
            expr = F.lit(None)
        cols.append(expr.cast(f.dataType).alias(f.name))
    return df.select(*cols)


_INTEGER_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}


def _widens(old: T.DataType, new: T.DataType) -> bool:
    """True when every value of type ``new`` fits a column of type ``old`` exactly."""
    if old == new:
        return True
    digits = _INTEGER_DIGITS.get(type(new))
    if isinstance(old, T.DecimalType):
        if isinstance(new, T.DecimalType):
            return old.scale >= new.scale and old.precision - old.scale >= new.precision - new.scale
        return digits is not None and old.precision - old.scale >= digits
    if type(old) in _INTEGER_DIGITS:
        return digits is not None and digits < _INTEGER_DIGITS[type(old)]
    if isinstance(old, T.DoubleType):  # holds integers of up to 15 digits exactly
        return isinstance(new, T.FloatType) or (digits is not None and digits <= 15)
    if isinstance(old, T.FloatType):
        return digits is not None and digits <= 6
    return isinstance(old, (T.TimestampType, T.TimestampNTZType)) and isinstance(new, T.DateType)


def align_for_append(df: DataFrame, table_schema: T.StructType) -> DataFrame:
    """Casts ``df`` to the table's types for shared columns; new columns are kept.

    A column whose table type cannot hold the new values without loss (a narrowing
    change, such as a string into an integer column) is rejected.
    """
    cols = []
    table_types = {f.name: f.dataType for f in table_schema.fields}
    for f in df.schema.fields:
        old = table_types.get(f.name)
        if old is None:
            cols.append(F.col(f.name))
        elif _widens(old, f.dataType):
            cols.append(F.col(f.name).cast(old).alias(f.name))
        else:
            raise TypeError(f"column {f.name}: {f.dataType.simpleString()} does not fit the "
                            f"table's {old.simpleString()}")
    return df.select(*cols)


def append_evolving(spark: SparkSession, df: DataFrame, path: str,
                    partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Appends to a table folder, adding any new columns; older rows read them as NULL."""
    current = read_evolving(spark, path, fmt).schema if fs.exists(spark, path) else None
    data = align_for_append(df, current) if current is not None else df
    write_files(data, fmt, path, "append", partition_by=partition_by)


def read_evolving(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reads a table whose files may carry different column sets (schema merging)."""
    return spark.read.option("mergeSchema", "true").format(fmt).load(path)
