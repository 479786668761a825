"""Dashboard summaries and the dataset profile.

Each summary is one global aggregation over a per-key pre-aggregate (per
language or per year), so the final single-row step merges one partial
result per partition, never the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.text import thousands, year_span

NOT_AVAILABLE = "N/A"
PROFILE_LANGUAGE_SAMPLE = 10


def _language_totals(report: DataFrame) -> DataFrame:
    return report.groupBy("language").agg(
        F.sum("stars_sum").alias("stars"), F.sum("repo_count").alias("repos"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))


def _best_language() -> Column:
    """The language with the most stars, then most repositories, then the
    smallest by code point; '' never wins."""
    named = F.col("language") != F.lit("")
    stars = F.coalesce(F.col("stars"), F.lit(0))
    repos = F.coalesce(F.col("repos"), F.lit(0))
    key = F.struct((-stars).alias("s"), (-repos).alias("r"), F.col("language").alias("l"))
    return F.coalesce(F.min_by(F.when(named, F.col("language")), F.when(named, key)),
                      F.lit(NOT_AVAILABLE))


def top_language(report: DataFrame) -> DataFrame:
    """One row naming the top language over all years, or 'N/A'."""
    return _language_totals(report).agg(_best_language().alias("top_language"))


def dashboard_summary(report: DataFrame) -> DataFrame:
    """One row: total repositories with thousands separators, number of
    languages, the years covered and the top language."""
    totals = _language_totals(report)
    lo, hi = F.min("first_year"), F.max("last_year")
    return totals.agg(
        thousands(F.coalesce(F.sum("repos"), F.lit(0))).alias("total_repos"),
        F.count("language").alias("languages"),
        F.coalesce(year_span(lo, hi), F.lit(NOT_AVAILABLE)).alias("years_covered"),
        _best_language().alias("top_language"))


def dataset_profile(repos: DataFrame, sample: int = PROFILE_LANGUAGE_SAMPLE) -> DataFrame:
    """One row: row count, column names, the distinct creation years in
    order and the first ``sample`` distinct languages by code point.

    Distinct values are reduced per key before they are gathered, and only
    ``sample`` languages are ever kept for the array.
    """
    columns = F.array(*[F.lit(c) for c in repos.columns])
    languages = (repos.where(F.col("language").isNotNull()).select("language").distinct()
                 .orderBy("language").limit(sample))
    years = repos.where(F.col("created_year").isNotNull()).select("created_year").distinct()
    rows = (repos.select(F.lit(1).alias("n"), F.lit(None).cast("int").alias("y"),
                         F.lit(None).cast("string").alias("l"))
            .unionByName(years.select(F.lit(0).alias("n"), F.col("created_year").alias("y"),
                                      F.lit(None).cast("string").alias("l")))
            .unionByName(languages.select(F.lit(0).alias("n"), F.lit(None).cast("int").alias("y"),
                                          F.col("language").alias("l"))))
    return rows.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
                    columns.alias("columns"),
                    F.sort_array(F.collect_list("y")).alias("years"),
                    F.sort_array(F.collect_list("l")).alias("languages"))


_REPORT_CELLS = """SELECT language, created_year AS year, count(*) AS repo_count,
       CAST(coalesce(sum(stars), 0) AS BIGINT) AS stars_sum
FROM repo_snapshot WHERE language IS NOT NULL AND created_year IS NOT NULL
GROUP BY language, created_year"""

_TOP = f"""(SELECT language FROM (SELECT language, sum(stars_sum) AS s, sum(repo_count) AS r
                   FROM ({_REPORT_CELLS}) c WHERE language <> '' GROUP BY language) t
  ORDER BY s DESC, r DESC, language ASC LIMIT 1)"""

# Reference SQL (DuckDB) over the repository table.
TOP_LANGUAGE_SQL = f"SELECT coalesce({_TOP}, 'N/A') AS top_language"

DASHBOARD_SUMMARY_SQL = f"""
SELECT format('{{:,}}', CAST(coalesce(sum(repo_count), 0) AS BIGINT)) AS total_repos,
       count(DISTINCT language) AS languages,
       CASE WHEN min(year) IS NULL THEN 'N/A'
            ELSE CAST(min(year) AS VARCHAR) || ' – ' || CAST(max(year) AS VARCHAR) END AS years_covered,
       coalesce({_TOP}, 'N/A') AS top_language
FROM ({_REPORT_CELLS}) c
"""

DATASET_PROFILE_SQL = """
SELECT (SELECT count(*) FROM repo_snapshot) AS row_count,
       ['id', 'name', 'language', 'created_year', 'topics', 'stars', 'forks', 'description',
        'watchers', 'open_issues', 'size'] AS columns,
       (SELECT coalesce(list(y ORDER BY y), CAST([] AS INTEGER[]))
        FROM (SELECT DISTINCT created_year AS y FROM repo_snapshot WHERE created_year IS NOT NULL) d) AS years,
       (SELECT coalesce(list(l ORDER BY l), CAST([] AS VARCHAR[]))
        FROM (SELECT DISTINCT language AS l FROM repo_snapshot WHERE language IS NOT NULL
              ORDER BY l LIMIT 10) d) AS languages
"""
