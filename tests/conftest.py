"""Shared fixtures: one local Spark session, the test tables and DuckDB."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from starlens.session import build_session

PROJECT_TABLES = ["repo_snapshot", "repo_writes", "search_pages", "snapshot_lines", "profiles", "crawl_plan", "crawl_log"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    session = build_session("starlens-tests", "local[*]", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="starlens-test-ckpt-"))
    yield session


@pytest.fixture
def tmp_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck01(sf01):
    return duck_over(sf01)
