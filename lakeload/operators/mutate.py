"""Row changes on partitioned Parquet tables: merge, update, delete, compact.

Parquet tables have no row-level writes, so each change rewrites whole partitions,
and only the partitions it touches:

1. find the keys of the touched partitions: metadata, one row per folder;
2. compute their new contents from their old rows; the keys are literals in the scan's
   partition filter, so no other folder's files are opened;
3. write them with dynamic partition overwrite, which swaps files only when the job
   commits: it replaces exactly the partitions present and leaves the others alone;
4. empty the touched partitions that have no rows left (a static partition overwrite
   with no rows) and drop their empty folders.

One writer at a time; a failure before the commit leaves the table unchanged, and
rerunning a change after a failure in step 4 gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.params import sql_literal
from lakeload.operators.tables import create_table, quote_ident
from lakeload.sinks.writers import observed, write_files
from lakeload.session import fresh_dir
from lakeload.sources import fs
from lakeload.sources.layout import partition_path


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A partitioned table read with a fixed schema (partition columns keep their types)."""
    return spark.read.schema(schema).parquet(path)


def _partition_key(parts: Sequence[str]) -> Column:
    """A partition's key as one text, never NULL (a NULL value is a partition too)."""
    return F.to_json(F.array(*[F.col(p).cast("string") for p in parts]))


def _in_partitions(keys: DataFrame, parts: Sequence[str]) -> tuple[Column, dict[str, dict]]:
    """A filter that holds in the partitions of ``keys``, and those partitions by key text."""
    found = {r["_key"]: {p: r[p] for p in parts}
             for r in keys.select(*parts).distinct().withColumn("_key", _partition_key(parts)).collect()}
    return _partition_key(parts).isin(list(found)), found


def replace_partitions(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str],
                       rows: DataFrame, replaced: DataFrame, max_records_per_file: int | None = None) -> list[dict]:
    """Makes ``rows`` the whole contents of the ``replaced`` partitions (rows of partition keys).

    Partitions that ``rows`` does not reach are emptied and their folders removed; their
    keys are returned.  ``rows`` may be computed from the table itself.
    """
    parts = list(partition_by)
    _, keys = _in_partitions(replaced, parts)
    return _overwrite(spark, path, schema, parts, rows, keys, max_records_per_file)


def _overwrite(spark: SparkSession, path: str, schema: T.StructType, parts: list[str], rows: DataFrame,
               keys: dict[str, dict], max_records_per_file: int | None) -> list[dict]:
    written = Observation("written_partitions")
    counted = rows.select(*schema.fieldNames()).observe(written, F.collect_set(_partition_key(parts)).alias("keys"))
    write_files(counted, "parquet", path, "overwrite", partition_by=parts, max_records_per_file=max_records_per_file)
    present = set(observed(written, "keys", ()))
    emptied = [key for text, key in keys.items() if text not in present]
    clear_partitions(spark, path, schema, parts, emptied)
    return emptied


def rewrite_partitions(spark: SparkSession, path: str, schema: T.StructType,
                       partition_by: Sequence[str], touched: DataFrame,
                       change: Callable[[DataFrame], DataFrame],
                       max_records_per_file: int | None = None) -> list[dict]:
    """Replaces the touched partitions of a table by ``change(old rows)``.

    ``touched`` holds partition-key rows, of every partition that ``change`` takes rows
    from or puts rows into; ``change`` maps the old rows of those partitions to their new
    rows (same schema).  Returns the keys of partitions that the change emptied, whose
    folders were removed.
    """
    parts = list(partition_by)
    inside, keys = _in_partitions(touched, parts)
    if not keys:
        return []
    old = read_partitioned(spark, path, schema).where(inside)
    return _overwrite(spark, path, schema, parts, change(old), keys, max_records_per_file)


def _folder_value(value) -> str:
    return "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)


def clear_partitions(spark: SparkSession, path: str, schema: T.StructType,
                     partition_by: Sequence[str], keys: list[dict]) -> None:
    """Empties the given partitions of a table by path, and drops their folders.

    Spark removes the data: each partition is overwritten with no rows by a static
    ``INSERT OVERWRITE ... PARTITION`` through a temporary external table on the path.
    The empty leaf folder that overwrite leaves is then removed (only if empty), so
    the partition is gone also when partitions are registered again.
    """
    parts = list(partition_by)
    if not keys:
        return
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    name = f"clear_{fresh_dir(spark, 'clear').rsplit('-', 1)[-1]}"
    create_table(session, name, path, schema, parts, register=False)
    data = [f for f in schema.fields if f.name not in parts]
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {quote_ident(f.name)}" for f in data)

    try:
        for key in keys:  # one by one: writers into one table folder would clean up each other's files
            spec = ", ".join(f"{quote_ident(p)} = {sql_literal(key[p])}" for p in parts)
            session.sql(f"INSERT OVERWRITE TABLE {quote_ident(name)} PARTITION ({spec}) SELECT {nothing} WHERE false")
            fs.remove_empty_dir(spark, partition_path(path, **{p: _folder_value(key[p]) for p in parts}))
    finally:
        session.sql(f"DROP TABLE IF EXISTS {quote_ident(name)}")


def update_where(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: Sequence[str], condition: Column,
                 assignments: Mapping[str, Column]) -> list[dict]:
    """``UPDATE table SET col = expr ... WHERE condition`` on the touched partitions.

    Rows may move to another partition, whose own rows stay.
    """
    parts = list(partition_by)
    left = F.struct(*[F.col(p).alias(p) for p in parts])
    entered = F.struct(*[assignments[p].cast(schema[p].dataType).alias(p) if p in assignments else F.col(p).alias(p)
                         for p in parts])
    touched = (read_partitioned(spark, path, schema).where(condition)
               .select(F.explode(F.array(left, entered)).alias("part")).select("part.*"))

    def change(old: DataFrame) -> DataFrame:
        hit = F.coalesce(condition, F.lit(False))
        return old.withColumns({c: F.when(hit, e).otherwise(F.col(c)).cast(schema[c].dataType)
                                for c, e in assignments.items()})

    return rewrite_partitions(spark, path, schema, partition_by, touched, change)


def delete_where(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: Sequence[str], condition: Column) -> list[dict]:
    """``DELETE FROM table WHERE condition``; a row whose condition is NULL stays."""
    touched = read_partitioned(spark, path, schema).where(condition)
    return rewrite_partitions(
        spark, path, schema, partition_by, touched,
        lambda old: old.where(~F.coalesce(condition, F.lit(False))))


def check_unique_source(source: DataFrame, key: Sequence[str]) -> None:
    """Fails, before any write, when two different source rows share a key."""
    dup = (source.dropDuplicates().groupBy(*key).count().where(F.col("count") > 1).limit(1)
           .collect())
    if dup:
        raise ValueError(f"ambiguous merge source: several rows for key "
                         f"{ {k: dup[0][k] for k in key} }")


def merge_upsert(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: Sequence[str], source: DataFrame, key: Sequence[str],
                 delete: Column | None = None) -> list[dict]:
    """``MERGE INTO table USING source ON key``: delete, update or insert each key.

    ``source`` holds table-shaped rows (exact repeats allowed); rows where ``delete``
    holds remove their key, the others replace or insert it.  Two different source
    rows for one key fail the merge before anything is written.  When the key does not
    include the partition columns, a key may move between partitions: the partitions
    holding the matched target rows are rewritten too (found by a semi-join on the key
    columns alone, so the scan reads only those columns).
    """
    key = list(key)
    src = source.dropDuplicates()
    check_unique_source(src, key)
    is_delete = F.coalesce(delete, F.lit(False)) if delete is not None else F.lit(False)
    marked = src.withColumn("_delete", is_delete)
    staged_src = fresh_dir(spark, "merge-source")
    marked.write.parquet(staged_src)
    marked = spark.read.parquet(staged_src)

    def change(old: DataFrame) -> DataFrame:
        kept = old.join(marked.select(*key), key, "left_anti")
        upserts = marked.where(~F.col("_delete")).select(*schema.fieldNames())
        return kept.unionByName(upserts)

    parts = list(partition_by)
    touched = marked.select(*parts)
    if not set(parts) <= set(key):
        target = read_partitioned(spark, path, schema).select(*key, *parts)
        touched = touched.unionByName(
            target.join(marked.select(*key), key, "left_semi").select(*parts))
    return rewrite_partitions(spark, path, schema, partition_by, touched, change)


def compact(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str],
            max_records_per_file: int = 1_000_000, touched: DataFrame | None = None) -> list[dict]:
    """Rewrites partitions into few files each, with exactly the same rows."""
    keys = touched if touched is not None else read_partitioned(spark, path, schema)
    return rewrite_partitions(spark, path, schema, partition_by, keys, lambda old: old,
                              max_records_per_file=max_records_per_file)
