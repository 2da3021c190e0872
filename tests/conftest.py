"""Shared fixtures: one local Spark session, the data folders, and DuckDB reference queries."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    """The smallest scale, used by most tests."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lakeload-test-")
    session = (SparkSession.builder.master("local[4]").appName("lakeload-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tmp_root(spark):
    """A fresh folder under the session's work root."""
    from lakeload.session import fresh_dir
    return fresh_dir(spark, "test")


def duckdb_rows(data_dir: str, sql: str):
    """Runs DuckDB SQL with every table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con.execute(sql).fetchall()


def rows(df):
    """Collected rows as tuples, sorted for bag comparison."""
    return sorted((tuple(r) for r in df.collect()), key=_key)


def _key(t):
    return tuple((x is None, str(x)) for x in t)


def same_bag(a, b):
    return sorted(a, key=_key) == sorted(b, key=_key)
