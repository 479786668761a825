"""Per-cell aggregates.

A *cell* is a (language, creation year) pair.  One grouped aggregate,
``cell_stats``, carries everything the per-cell analyses need (row count,
non-null id count, non-null star count and star sum), so counts, averages,
shares, ranks and growth all come from a single scan and a single shuffle of
tiny partial aggregates.  Spark's partial (map-side) aggregation absorbs key
skew: a cell holding a third of all rows costs no more shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.numeric import pct_of, round_scaled
from starlens.operators.cleaning import REPORT, check_profile, has_cell


def cell_stats(repos: DataFrame) -> DataFrame:
    """One row per cell: row_count, id_count, star_sum (null when no star is
    known) and star_count."""
    return (repos.where(has_cell(repos))
            .groupBy("language", F.col("created_year").alias("year"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count("id").alias("id_count"),
                 F.sum("stars").alias("star_sum"),
                 F.count("stars").alias("star_count")))


def report_cells(stats: DataFrame) -> DataFrame:
    """Cells by the ``report`` rules: rows counted, missing stars as 0."""
    return stats.select("language", "year",
                        F.col("row_count").alias("repo_count"),
                        F.coalesce(F.col("star_sum"), F.lit(0).cast("bigint")).alias("stars_sum"))


def strict_cells(stats: DataFrame) -> DataFrame:
    """Cells by the ``strict`` rules: non-null ids counted, missing stars ignored."""
    return stats.select("language", "year",
                        F.col("id_count").alias("repo_count"),
                        F.col("star_sum").alias("stars_sum"))


def cells(repos: DataFrame, profile: str = REPORT) -> DataFrame:
    """``language, year, repo_count, stars_sum`` by the given profile."""
    stats = cell_stats(repos)
    return report_cells(stats) if check_profile(profile) == REPORT else strict_cells(stats)


def lang_year_counts(repos: DataFrame, profile: str = REPORT) -> DataFrame:
    """Repository count and star total per cell."""
    return cells(repos, profile)


def star_averages(repos: DataFrame) -> DataFrame:
    """``report``: total, count and mean stars per cell, mean to 2 places."""
    return star_averages_from_stats(cell_stats(repos))


def star_averages_from_stats(stats: DataFrame) -> DataFrame:
    c = report_cells(stats)
    return c.select("language", "year", F.col("stars_sum").alias("total_stars"), "repo_count",
                    round_scaled(F.try_divide(F.col("stars_sum").cast("double"),
                                              F.col("repo_count").cast("double")), 2).alias("avg_stars"))


def star_means(repos: DataFrame) -> DataFrame:
    """``strict``: unrounded mean of the known stars per cell."""
    return star_means_from_stats(cell_stats(repos))


def star_means_from_stats(stats: DataFrame) -> DataFrame:
    return stats.select("language", "year",
                        F.try_divide(F.col("star_sum").cast("double"),
                                     F.col("star_count").cast("double")).alias("avg_stars"))


def top_languages(repos: DataFrame) -> DataFrame:
    """``report``: per cell the non-null id count, star total and the mean
    rounded to a whole number (still a double); no rank and no cut-off."""
    return top_languages_from_stats(cell_stats(repos))


def top_languages_from_stats(stats: DataFrame) -> DataFrame:
    total = F.coalesce(F.col("star_sum"), F.lit(0).cast("bigint"))
    return stats.select("language", "year", F.col("id_count").alias("repo_count"),
                        total.alias("total_stars"),
                        round_scaled(F.try_divide(total.cast("double"),
                                                  F.col("id_count").cast("double")), 0).alias("avg_stars"))


def year_totals(report: DataFrame) -> DataFrame:
    """Re-aggregate ``report`` cells to repository and star totals per year."""
    return report.groupBy("year").agg(F.sum("repo_count").alias("year_total"),
                                      F.sum("stars_sum").alias("year_star_total"))


def market_share(report: DataFrame) -> DataFrame:
    """``report``: each cell's percentage of its year's repositories and
    stars, each rounded to 2 places; null when the year's total is 0.

    The year totals come from a window sum over the cells rather than a join
    with a re-aggregate, so the cell aggregate is read once.
    """
    by_year = _year_window()
    return report.select(
        "language", "year",
        F.col("repo_count").alias("lang_count"),
        F.col("stars_sum").alias("star_sum"),
        F.sum("repo_count").over(by_year).alias("year_total"),
        F.sum("stars_sum").over(by_year).alias("year_star_total"),
    ).withColumn("share_pct", round_scaled(pct_of(F.col("lang_count"), F.col("year_total")), 2)) \
     .withColumn("share_pct_stars", round_scaled(pct_of(F.col("star_sum"), F.col("year_star_total")), 2))


def star_share_detail(strict: DataFrame) -> DataFrame:
    """``strict`` cells with the year's known-star total and the unrounded
    star share."""
    return (strict.withColumn("year_star_total", F.sum("stars_sum").over(_year_window()))
            .withColumn("share_pct_stars", pct_of(F.col("stars_sum"), F.col("year_star_total"))))


def star_share(strict: DataFrame) -> DataFrame:
    """``strict``: each cell's unrounded percentage of its year's stars."""
    return star_share_detail(strict).select("language", "year", "share_pct_stars")


def star_histogram(repos: DataFrame) -> DataFrame:
    """How heavy-tailed stars are in each cell: repositories per power-of-ten
    bucket of known stars (bucket b holds 10^(b-1) <= stars < 10^b, bucket 0
    holds 0 stars).  The bucket is computed on integers, so 999 and 1000 land
    exactly where they should."""
    stars = F.col("stars")
    digits = F.length(stars.cast("string"))
    bucket = F.when(stars <= 0, F.lit(0)).otherwise(digits).cast("int")
    return (repos.where(has_cell(repos) & stars.isNotNull())
            .groupBy("language", F.col("created_year").alias("year"), bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("repos"), F.sum("stars").alias("stars_sum")))


def _year_window() -> Window:
    return Window.partitionBy("year")


# Reference SQL (DuckDB) over the repository table, one statement per query.
CELL_STATS_SQL = """
SELECT language, created_year AS year, count(*) AS row_count, count(id) AS id_count,
       CAST(sum(stars) AS BIGINT) AS star_sum, count(stars) AS star_count
FROM repo_snapshot WHERE language IS NOT NULL AND created_year IS NOT NULL
GROUP BY language, created_year
"""

REPORT_CELLS_SQL = """
SELECT language, created_year AS year, count(*) AS repo_count,
       CAST(coalesce(sum(stars), 0) AS BIGINT) AS stars_sum
FROM repo_snapshot WHERE language IS NOT NULL AND created_year IS NOT NULL
GROUP BY language, created_year
"""

STRICT_CELLS_SQL = """
SELECT language, created_year AS year, count(id) AS repo_count,
       CAST(sum(stars) AS BIGINT) AS stars_sum
FROM repo_snapshot WHERE language IS NOT NULL AND created_year IS NOT NULL
GROUP BY language, created_year
"""

STAR_AVERAGES_SQL = f"""
SELECT language, year, stars_sum AS total_stars, repo_count,
       round_even(CAST(stars_sum AS DOUBLE) / repo_count * 100, 0) / 100 + 0.0 AS avg_stars
FROM ({REPORT_CELLS_SQL}) c
"""

STAR_MEANS_SQL = """
SELECT language, created_year AS year, avg(stars) AS avg_stars
FROM repo_snapshot WHERE language IS NOT NULL AND created_year IS NOT NULL
GROUP BY language, created_year
"""

TOP_LANGUAGES_SQL = """
SELECT language, year, repo_count, total_stars,
       CASE WHEN repo_count = 0 THEN NULL
            ELSE round_even(CAST(total_stars AS DOUBLE) / repo_count, 0) + 0.0 END AS avg_stars
FROM (SELECT language, created_year AS year, count(id) AS repo_count,
             CAST(coalesce(sum(stars), 0) AS BIGINT) AS total_stars
      FROM repo_snapshot WHERE language IS NOT NULL AND created_year IS NOT NULL
      GROUP BY language, created_year) c
"""

YEAR_TOTALS_SQL = f"""
SELECT year, CAST(sum(repo_count) AS BIGINT) AS year_total,
       CAST(sum(stars_sum) AS BIGINT) AS year_star_total
FROM ({REPORT_CELLS_SQL}) c GROUP BY year
"""

MARKET_SHARE_SQL = f"""
SELECT language, year, lang_count, star_sum, year_total, year_star_total,
       CASE WHEN year_total = 0 THEN NULL
            ELSE round_even(CAST(lang_count AS DOUBLE) / year_total * 100 * 100, 0) / 100 + 0.0 END AS share_pct,
       CASE WHEN year_star_total = 0 THEN NULL
            ELSE round_even(CAST(star_sum AS DOUBLE) / year_star_total * 100 * 100, 0) / 100 + 0.0 END AS share_pct_stars
FROM (SELECT language, year, repo_count AS lang_count, stars_sum AS star_sum,
             CAST(sum(repo_count) OVER (PARTITION BY year) AS BIGINT) AS year_total,
             CAST(sum(stars_sum) OVER (PARTITION BY year) AS BIGINT) AS year_star_total
      FROM ({REPORT_CELLS_SQL}) c) s
"""

STAR_SHARE_SQL = f"""
SELECT language, year,
       CASE WHEN stars_sum IS NULL OR t IS NULL OR t = 0 THEN NULL
            ELSE CAST(stars_sum AS DOUBLE) / t * 100 END AS share_pct_stars
FROM (SELECT *, sum(stars_sum) OVER (PARTITION BY year) AS t FROM ({STRICT_CELLS_SQL}) c) s
"""

STAR_HISTOGRAM_SQL = """
SELECT language, created_year AS year,
       CAST(CASE WHEN stars <= 0 THEN 0 ELSE length(CAST(stars AS VARCHAR)) END AS INTEGER) AS bucket,
       count(*) AS repos, CAST(sum(stars) AS BIGINT) AS stars_sum
FROM repo_snapshot WHERE language IS NOT NULL AND created_year IS NOT NULL AND stars IS NOT NULL
GROUP BY ALL
"""
