"""Window operators over cells: ranks, year-over-year growth and trends.

Windows partition the per-cell aggregate, which has one row per (language,
year), so a window partition holds at most one row per creation year no
matter how skewed the repository table is.  "Previous year" always means the
language's previous *observed* year: gaps are not filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.numeric import pct_change, round_exact, round_half_up_shortest
from starlens.operators.cells import star_share_detail


def language_ranks(strict: DataFrame) -> DataFrame:
    """``strict``: rank languages within a year by repository count.

    Ties share a rank and leave a gap (``rank``, not ``dense_rank``); every
    cell is kept.
    """
    w = Window.partitionBy("year").orderBy(F.desc("repo_count"))
    return strict.select("language", "year", "repo_count", "stars_sum",
                         F.rank().over(w).cast("int").alias("rank"))


def growth_rates(report: DataFrame) -> DataFrame:
    """``report``: percentage change in count and in stars from the
    language's previous observed year, rounded exactly to 2 places.

    Null unless the previous value is above 0; first years are kept.
    """
    w = Window.partitionBy("language").orderBy("year")
    prev_count = F.lag("repo_count").over(w)
    prev_stars = F.lag("stars_sum").over(w)
    out = report.select("language", "year", "repo_count", "stars_sum",
                        prev_count.alias("prev_year_count"), prev_stars.alias("prev_year_stars"))
    return out.select(
        "*",
        F.when(F.col("prev_year_count") > 0,
               round_exact(pct_change(F.col("repo_count"), F.col("prev_year_count")), 2)).alias("growth_pct"),
        F.when(F.col("prev_year_stars") > 0,
               round_exact(pct_change(F.col("stars_sum"), F.col("prev_year_stars")), 2)).alias("growth_stars_pct"),
    )


def share_growth(strict: DataFrame) -> DataFrame:
    """``strict``: relative change of a language's star share from its
    previous observed year (not a difference in percentage points), rounded
    half up to 2 places.  Rows without a defined change are dropped."""
    w = Window.partitionBy("language").orderBy("year")
    shares = star_share_detail(strict).withColumn("prev_share_pct", F.lag("share_pct_stars").over(w))
    growth = round_half_up_shortest(
        F.try_divide(F.col("share_pct_stars") - F.col("prev_share_pct"), F.col("prev_share_pct"))
        * F.lit(100.0), 2)
    return (shares.withColumn("growth_stars_pct", growth)
            .where(F.col("growth_stars_pct").isNotNull())
            .select("year", "language", "repo_count", "stars_sum", "year_star_total",
                    "share_pct_stars", "prev_share_pct", "growth_stars_pct"))


def language_trend_slope(report: DataFrame) -> DataFrame:
    """Least-squares line ``repo_count = intercept + slope * year`` per language.

    The normal equations are solved on exact integer sums (n, sum x, sum y,
    sum xy, sum x^2), so the only rounding is the final division; a language
    observed in a single year has no line.
    """
    x = F.col("year").cast("decimal(38,0)")
    y = F.col("repo_count").cast("decimal(38,0)")
    sums = report.groupBy("language").agg(
        F.count(F.lit(1)).alias("years"),
        F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"))
    n = F.col("years").cast("decimal(38,0)")
    det = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope_num = n * F.col("sxy") - F.col("sx") * F.col("sy")
    icpt_num = F.col("sy") * F.col("sxx") - F.col("sx") * F.col("sxy")
    defined = (F.col("years") > 1) & (det != 0)
    return sums.select(
        "language", "years",
        F.when(defined, slope_num.cast("double") / det.cast("double")).alias("slope"),
        F.when(defined, icpt_num.cast("double") / det.cast("double")).alias("intercept"))


def language_concentration(report: DataFrame) -> DataFrame:
    """How concentrated each creation year is on few languages.

    ``hhi`` is the Herfindahl-Hirschman index of the languages' repository
    shares (sum of squared shares, 1 when one language has everything),
    computed from exact integer sums so the only rounding is the final
    division.  ``languages_for_half`` is the fewest languages, largest
    first, that hold at least half of the year's repositories.
    """
    by_year = Window.partitionBy("year")
    ranked = Window.partitionBy("year").orderBy(F.desc("n"), F.asc("language")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cells = (report.select("language", "year", F.col("repo_count").cast("decimal(38,0)").alias("n"))
             .withColumn("total", F.sum("n").over(by_year))
             .withColumn("running", F.sum("n").over(ranked))
             .withColumn("before", F.col("running") - F.col("n")))
    return cells.groupBy("year").agg(
        F.count(F.lit(1)).alias("languages"),
        F.max("total").cast("bigint").alias("repos"),
        (F.sum(F.col("n") * F.col("n")).cast("double")
         / (F.max("total") * F.max("total")).cast("double")).alias("hhi"),
        F.count(F.when(F.col("before") * 2 < F.col("total"), 1)).alias("languages_for_half"))


_REPORT_CELLS = """SELECT language, created_year AS year, count(*) AS repo_count,
       CAST(coalesce(sum(stars), 0) AS BIGINT) AS stars_sum
FROM repo_snapshot WHERE language IS NOT NULL AND created_year IS NOT NULL
GROUP BY language, created_year"""

_STRICT_CELLS = """SELECT language, created_year AS year, count(id) AS repo_count,
       CAST(sum(stars) AS BIGINT) AS stars_sum
FROM repo_snapshot WHERE language IS NOT NULL AND created_year IS NOT NULL
GROUP BY language, created_year"""

# Reference SQL (DuckDB) over the repository table.
LANGUAGE_RANKS_SQL = f"""
SELECT language, year, repo_count, stars_sum,
       CAST(rank() OVER (PARTITION BY year ORDER BY repo_count DESC) AS INTEGER) AS rank
FROM ({_STRICT_CELLS}) c
"""

GROWTH_RATES_SQL = f"""
SELECT language, year, repo_count, stars_sum, prev_year_count, prev_year_stars,
       CASE WHEN prev_year_count > 0 THEN CAST(printf('%.2f',
            CAST(repo_count - prev_year_count AS DOUBLE) / prev_year_count * 100) AS DOUBLE) + 0.0 END AS growth_pct,
       CASE WHEN prev_year_stars > 0 THEN CAST(printf('%.2f',
            CAST(stars_sum - prev_year_stars AS DOUBLE) / prev_year_stars * 100) AS DOUBLE) + 0.0 END AS growth_stars_pct
FROM (SELECT *, lag(repo_count) OVER w AS prev_year_count, lag(stars_sum) OVER w AS prev_year_stars
      FROM ({_REPORT_CELLS}) c WINDOW w AS (PARTITION BY language ORDER BY year)) s
"""

SHARE_GROWTH_SQL = f"""
SELECT year, language, repo_count, stars_sum, year_star_total, share_pct_stars, prev_share_pct,
       growth_stars_pct
FROM (SELECT *, CASE WHEN prev_share_pct IS NULL OR share_pct_stars IS NULL OR prev_share_pct = 0 THEN NULL
                ELSE CAST(round(CAST(CAST((share_pct_stars - prev_share_pct) / prev_share_pct * 100 AS VARCHAR)
                                     AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS growth_stars_pct
      FROM (SELECT *, lag(share_pct_stars) OVER (PARTITION BY language ORDER BY year) AS prev_share_pct
            FROM (SELECT *, CASE WHEN stars_sum IS NULL OR year_star_total IS NULL OR year_star_total = 0
                                 THEN NULL ELSE CAST(stars_sum AS DOUBLE) / year_star_total * 100 END
                                 AS share_pct_stars
                  FROM (SELECT *, CAST(sum(stars_sum) OVER (PARTITION BY year) AS BIGINT) AS year_star_total
                        FROM ({_STRICT_CELLS}) c) t) u) v) g
WHERE growth_stars_pct IS NOT NULL
"""

LANGUAGE_TREND_SLOPE_SQL = f"""
SELECT language, years,
       CASE WHEN years > 1 AND det <> 0 THEN CAST(years * sxy - sx * sy AS DOUBLE) / CAST(det AS DOUBLE) END AS slope,
       CASE WHEN years > 1 AND det <> 0 THEN CAST(sy * sxx - sx * sxy AS DOUBLE) / CAST(det AS DOUBLE) END AS intercept
FROM (SELECT language, count(*) AS years,
             CAST(sum(year) AS HUGEINT) AS sx, CAST(sum(repo_count) AS HUGEINT) AS sy,
             CAST(sum(CAST(year AS HUGEINT) * repo_count) AS HUGEINT) AS sxy,
             CAST(sum(CAST(year AS HUGEINT) * year) AS HUGEINT) AS sxx,
             CAST(count(*) AS HUGEINT) * CAST(sum(CAST(year AS HUGEINT) * year) AS HUGEINT)
               - CAST(sum(year) AS HUGEINT) * CAST(sum(year) AS HUGEINT) AS det
      FROM ({_REPORT_CELLS}) c GROUP BY language) s
"""

LANGUAGE_CONCENTRATION_SQL = f"""
SELECT year, count(*) AS languages, CAST(max(total) AS BIGINT) AS repos,
       CAST(sum(CAST(repo_count AS HUGEINT) * repo_count) AS DOUBLE) / CAST(max(total) * max(total) AS DOUBLE) AS hhi,
       count(*) FILTER (WHERE (running - repo_count) * 2 < total) AS languages_for_half
FROM (SELECT *, CAST(sum(repo_count) OVER (PARTITION BY year) AS HUGEINT) AS total,
             sum(repo_count) OVER (PARTITION BY year ORDER BY repo_count DESC, language
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
      FROM ({_REPORT_CELLS}) c) s
GROUP BY year
"""
