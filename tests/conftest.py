"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB connection."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "payments",
    "bank_lines",
    "match_ledger",
    "tenant_modules",
    "rule_groups",
    "group_members",
    "match_rules",
    "data_views",
    "view_columns",
    "template_lines",
    "rule_conditions",
]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (environment variable TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="ledgermatch-test-ck-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("ledgermatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the scale folders")
    return path


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    return duck_for(sf001)


def _text(v) -> str:
    if v is None:
        return "<NULL>"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return str(v)


def canon(rows) -> list[tuple]:
    """Rows as sorted tuples of text (UTC for timestamps, a marker for NULL), for order-free comparison."""
    return sorted(tuple(_text(v) for v in r) for r in rows)
