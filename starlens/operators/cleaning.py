"""Profiles and cleaning.

Two analysis profiles disagree on nulls:

``report`` (the default)
    Missing stars count as 0; no row is dropped up front, each analysis
    filters for itself; rows without a language still count for topics and
    top repositories.
``strict``
    Rows without a language or creation year are dropped everywhere; missing
    stars are ignored, so an all-null cell has a null sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.functions.numeric import number_or_zero

REPORT = "report"
STRICT = "strict"
PROFILES = (REPORT, STRICT)

OUTPUT_COLUMNS = ["id", "name", "language", "year", "topics", "stars", "forks",
                  "description", "watchers", "open_issues", "size"]


def check_profile(profile: str) -> str:
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")
    return profile


def has_cell(repos: DataFrame) -> F.Column:
    """Rows that belong to a (language, creation year) cell."""
    return F.col("language").isNotNull() & F.col("created_year").isNotNull()


def clean_strict(repos: DataFrame) -> DataFrame:
    """Drop rows without a language or creation year; rename the year."""
    return (repos.where(has_cell(repos))
            .withColumnRenamed("created_year", "year")
            .select(*OUTPUT_COLUMNS))


def clean_report(repos: DataFrame) -> DataFrame:
    """Keep every row; missing stars become 0; rename the year.

    Stars read leniently as text (numbers as written, "n/a", fractions) are
    coerced to whole numbers, with junk counted as 0.
    """
    if isinstance(repos.schema["stars"].dataType, T.StringType):
        stars = number_or_zero(F.col("stars"))
    else:
        stars = F.coalesce(F.col("stars"), F.lit(0).cast("bigint"))
    return (repos.withColumn("stars", stars)
            .withColumnRenamed("created_year", "year")
            .select(*OUTPUT_COLUMNS))


def explode_topics(repos: DataFrame, profile: str = REPORT) -> DataFrame:
    """One ``(id, topic, year)`` row per tag occurrence.

    ``report``: rows with a non-zero creation year and a tag array, language
    ignored; null and empty tags are skipped.  ``strict``: rows with a
    language and year; every element, null and '' included.  A tag repeated
    in one array gives repeated rows in both.
    """
    check_profile(profile)
    if profile == REPORT:
        rows = repos.where(F.col("created_year").isNotNull() & (F.col("created_year") != 0)
                           & F.col("topics").isNotNull())
        tags = F.filter("topics", lambda t: t.isNotNull() & (t != F.lit("")))
    else:
        rows = repos.where(has_cell(repos))
        tags = F.col("topics")
    return rows.select("id", F.explode(tags).alias("topic"),
                       F.col("created_year").alias("year"))


def record_count_strict(repos: DataFrame) -> DataFrame:
    """The number of rows the strict analyses use."""
    return repos.where(has_cell(repos)).agg(F.count(F.lit(1)).alias("records"))


# Reference SQL (DuckDB) over the repository table.
CLEAN_STRICT_SQL = """
SELECT id, name, language, created_year AS year, topics, stars, forks, description, watchers,
       open_issues, size
FROM repo_snapshot WHERE language IS NOT NULL AND created_year IS NOT NULL
"""

CLEAN_REPORT_SQL = """
SELECT id, name, language, created_year AS year, topics, coalesce(stars, 0) AS stars, forks,
       description, watchers, open_issues, size
FROM repo_snapshot
"""

RECORD_COUNT_STRICT_SQL = """
SELECT count(*) AS records FROM repo_snapshot WHERE language IS NOT NULL AND created_year IS NOT NULL
"""
