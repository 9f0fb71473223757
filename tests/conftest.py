"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB oracle runner."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from claimspark.schemas import TABLE_SCHEMAS
from claimspark.settings import build_session

CLAIM_TABLES = list(TABLE_SCHEMAS)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="claimspark-tests-")
    session = build_session(
        "local[4]", shuffle_partitions=8,
        **{"spark.checkpoint.dir": f"{scratch}/shared", "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per claim table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in CLAIM_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return _norm(tuple(value))
    return value


def spark_rows(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duck_rows(folder: str, sql: str) -> collections.Counter:
    con = duck(folder)
    try:
        return collections.Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())
    finally:
        con.close()


def assert_same_rows(df, folder: str, sql: str) -> None:
    """The Spark result equals the oracle as a multiset of rows."""
    got, want = spark_rows(df), duck_rows(folder, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}")
