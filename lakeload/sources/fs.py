"""Small file-system calls through the session's Hadoop configuration.

They work on any Hadoop URI (local, HDFS, object stores) and touch only metadata:
existence checks, new names for folders, and removal of folders that a job itself emptied.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Creates a folder (and its parents) if absent."""
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def rename_dir(spark: SparkSession, path: str, to: str) -> bool:
    """Gives a folder a new name that must be free; False when there is no such folder."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return False
    if exists(spark, to) or not fs.rename(hpath, _fs_and_path(spark, to)[1]):
        raise FileExistsError(f"{path} can't be renamed to {to}")
    return True


def is_table_log_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a transaction log folder (``_delta_log``)."""
    return exists(spark, f"{path.rstrip('/')}/_delta_log")


def remove_empty_dir(spark: SparkSession, path: str) -> bool:
    """Removes ``path`` only if it is an empty folder (never anything holding files)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath) or fs.listStatus(hpath):
        return False
    return bool(fs.delete(hpath, False))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small text file (job state such as a watermark), replacing it."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Reads a small text file written by :func:`write_text`; None if absent."""
    if not exists(spark, path):
        return None
    return "\n".join(r.value for r in spark.read.text(path).collect())
