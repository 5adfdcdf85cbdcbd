"""Shared fixtures: one local Spark session, the test tables and a DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (SparkSession.builder.master("local[4]").appName("specflow-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="specflow-tests-")
        session.conf.set("spark.checkpoint.dir", root)
        session.sparkContext.setCheckpointDir(root)
    return session


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per Parquet table of ``base_dir``."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in os.listdir(base_dir):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{os.path.join(base_dir, name)}'")
    return con


def normalized_rows(rows) -> list[tuple]:
    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        if getattr(v, "tzinfo", None) is not None:
            return v.replace(tzinfo=None)
        return v

    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    got = normalized_rows(df.collect())
    expected = normalized_rows(con.sql(sql).fetchall())
    assert len(got) == len(expected)
    assert got == expected
