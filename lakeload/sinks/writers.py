"""File and table sinks: CSV, JSON, Parquet and tables, under any save mode.

A partitioned write is one write: rows are rebalanced on the partition columns first
(adaptive execution splits a hot partition over several tasks and merges small ones),
so each partition folder gets few files and no data file lands at the root.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation

from lakeload.sources import fs
from lakeload.sources.files import _options, resolve_format

SAVE_MODES = ("append", "overwrite", "ignore", "errorifexists")


def check_mode(mode: str | None) -> str:
    m = (mode or "errorifexists").lower()
    if m == "error":
        m = "errorifexists"
    if m not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    return m


def observed(observation: Observation, name: str, default=0):
    """A metric taken during a write; ``default`` when Spark found the plan empty and took none."""
    try:
        return observation.get.get(name, default)
    except Py4JJavaError:
        return default


def write_files(df: DataFrame, fmt: str, path: str, mode: str | None = "errorifexists",
                options: Mapping | None = None, partition_by: Sequence[str] | None = None,
                max_records_per_file: int | None = None, replace_partitions: bool = True,
                table_format: str = "parquet") -> None:
    """Writes ``df`` at ``path``.

    ``partition_by`` lays rows out in ``col=value`` folders.  With ``overwrite`` and
    partition columns, ``replace_partitions`` replaces only the partitions present in
    ``df`` (dynamic partition overwrite) and leaves the others' files alone.
    ``max_records_per_file`` caps the rows in any one output file.
    """
    source = resolve_format(fmt, table_format)
    m = check_mode(mode)
    parts = list(partition_by or [])
    data = df.hint("rebalance", *parts) if parts else df
    writer = data.write.format(source).mode(m).options(**_options(options))
    if parts:
        writer = writer.partitionBy(*parts)
        if m == "overwrite":
            # A new table has no partitions to keep, and moving them in one by one takes time for each.
            keeps = replace_partitions and fs.exists(df.sparkSession, path)
            writer = writer.option("partitionOverwriteMode", "dynamic" if keeps else "static")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(int(max_records_per_file)))
    writer.save(path)


# Options that make CSV round trips lossless: multi-line quoted text, quotes escaped by
# doubling, no trimming, a NULL marker distinct from the empty string, and timestamps
# to the microsecond.
LOSSLESS_CSV = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# One task reads a whole file of multi-line CSV, so files written as such are kept to this many rows.
CSV_ROWS_PER_FILE = 1_000_000

# The same timestamp precision for JSON lines.
LOSSLESS_JSON = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}
