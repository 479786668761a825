"""Parquet tables of the repository data model.

A table named ``name`` lives at ``<root>/<name>.parquet``.  Reads are lazy, so
Catalyst prunes columns and pushes filters into the Parquet scan.  Every
table is read with its declared schema: nothing is inferred, and no file
footer is read just to plan a query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.schemas import COMPACT_REPO, CRAWL_LOG, CRAWL_PLAN, PROFILE, REPO_WRITE, SEARCH_PAGE, SNAPSHOT_LINE

SCHEMAS = {
    "repo_snapshot": COMPACT_REPO,
    "repo_writes": REPO_WRITE,
    "search_pages": SEARCH_PAGE,
    "snapshot_lines": SNAPSHOT_LINE,
    "profiles": PROFILE,
    "crawl_plan": CRAWL_PLAN,
    "crawl_log": CRAWL_LOG,
}


def table_path(root: str, name: str) -> str:
    """The folder of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``root`` with its declared
    schema (any other table is read with the schema in its files)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def repo_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The exported repository table (compact records, one row per id)."""
    return read_table(spark, root, "repo_snapshot")


def repo_writes(spark: SparkSession, root: str) -> DataFrame:
    """The log of repository documents written by ingest runs."""
    return read_table(spark, root, "repo_writes")


def search_pages(spark: SparkSession, root: str) -> DataFrame:
    """Landed search responses, one row per request."""
    return read_table(spark, root, "search_pages")


def snapshot_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw NDJSON export, one row per physical line."""
    return read_table(spark, root, "snapshot_lines")


def profiles(spark: SparkSession, root: str) -> DataFrame:
    """Repository owners (users and organizations)."""
    return read_table(spark, root, "profiles")


def crawl_plan(spark: SparkSession, root: str) -> DataFrame:
    """What each ingester requests: one row per (ingester, language, year)."""
    return read_table(spark, root, "crawl_plan")


def crawl_log(spark: SparkSession, root: str) -> DataFrame:
    """The crawls that ingest runs started."""
    return read_table(spark, root, "crawl_log")
