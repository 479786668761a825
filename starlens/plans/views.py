"""Ordered dashboard views.

Each view is an analysis result with ``position``, its 1-based place in
display order.  Positions are assigned without funnelling the rows through
one task: the rows are range-partitioned and sorted, materialised once with a
reliable checkpoint (so both passes below see the same partitioning even if
an executor is lost), counted per partition, and each row's position is its
partition's offset plus its place within the partition.  Only the offsets,
one row per partition, are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators import cells as C
from starlens.operators.topics import topic_counts
from starlens.operators.trends import growth_rates
from starlens.session import checkpoint_root


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``, the 1-based place of each row in ``order``.

    ``order`` should be a total order; ties otherwise get an arbitrary but
    consistent order.  The result is returned in display order.
    """
    checkpoint_root(df.sparkSession)
    columns = df.columns
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part")
               .agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select("_part", "_first", "_offset"))
    place = (F.col("_offset") + F.col("_seq") - F.col("_first") + F.lit(1)).cast("int")
    return (tagged.join(F.broadcast(offsets), "_part")
            .select(place.alias(name), *columns))


def order_lang_trends(cells: DataFrame) -> DataFrame:
    """A lang_year_counts dataset in display order: year, then language."""
    return with_position(cells, [F.asc("year"), F.asc("language")])


def order_star_averages(averages: DataFrame) -> DataFrame:
    """A star_averages dataset by year, then highest mean, then language."""
    return with_position(averages, [F.asc("year"), F.desc("avg_stars"), F.asc("language")])


def order_growth_rates(growth: DataFrame) -> DataFrame:
    """A growth_rates dataset without undefined count growth, by year, then
    growth, then language."""
    rows = growth.where(F.col("growth_pct").isNotNull())
    return with_position(rows, [F.asc("year"), F.desc("growth_pct"), F.asc("language")])


def order_top_languages(languages: DataFrame) -> DataFrame:
    """A top_languages dataset, biggest languages first within each year."""
    return with_position(languages, [F.asc("year"), F.desc("repo_count"), F.asc("language")])


def order_topic_trends(counts: DataFrame) -> DataFrame:
    """A topic_counts dataset, most frequent first."""
    return with_position(counts, [F.desc("count"), F.asc("year"), F.asc("topic")])


def order_market_share(share: DataFrame) -> DataFrame:
    """A market_share (or star_share) dataset, largest star share first
    within each year; a missing star share falls back to the repository
    share, then 0."""
    cols = share.columns
    fallbacks = [F.col(c) for c in ("share_pct_stars", "share_pct") if c in cols]
    key = F.coalesce(*fallbacks, F.lit(0.0))
    return with_position(share, [F.asc("year"), key.desc(), F.asc("language")])


def view_lang_trends(repos: DataFrame) -> DataFrame:
    """Cells by year, then language."""
    return order_lang_trends(C.cells(repos))


def view_star_averages(repos: DataFrame) -> DataFrame:
    """Star averages by year, then highest mean first, then language."""
    return order_star_averages(C.star_averages(repos))


def view_growth_rates(repos: DataFrame) -> DataFrame:
    """Growth rows with a defined count growth, by year, then growth, then
    language."""
    return order_growth_rates(growth_rates(C.cells(repos)))


def view_top_languages(repos: DataFrame) -> DataFrame:
    """Count, stars and whole-number mean per cell, biggest first per year."""
    return order_top_languages(C.top_languages(repos))


def view_topic_trends(repos: DataFrame) -> DataFrame:
    """Frequent tags per year, most frequent first."""
    return order_topic_trends(topic_counts(repos))


def view_market_share(repos: DataFrame) -> DataFrame:
    """Market share, largest star share first within each year."""
    return order_market_share(C.market_share(C.cells(repos)))


def view_top_repos(repos: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most-starred repositories in display order.

    The top-k result is bounded by ``k``, so a single ordered window over it
    is cheap.
    """
    stars = F.coalesce(F.col("stars"), F.lit(0).cast("bigint"))
    top = (repos.select("id", "name", "language",
                        F.coalesce(F.col("created_year"), F.lit(0)).alias("year"),
                        stars.alias("stars"),
                        F.coalesce(F.col("forks"), F.lit(0).cast("bigint")).alias("forks"))
           .orderBy(F.desc("stars"), F.asc_nulls_last("name"), F.asc("id")).limit(k))
    w = Window.orderBy(F.desc("stars"), F.asc_nulls_last("name"), F.asc("id"))
    return top.select(F.row_number().over(w).cast("int").alias("position"),
                      "name", "language", "year", "stars", "forks")


_REPORT_CELLS = """SELECT language, created_year AS year, count(*) AS repo_count,
       CAST(coalesce(sum(stars), 0) AS BIGINT) AS stars_sum
FROM repo_snapshot WHERE language IS NOT NULL AND created_year IS NOT NULL
GROUP BY language, created_year"""

# Reference SQL (DuckDB) over the repository table.
VIEW_LANG_TRENDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY year, language) AS INTEGER) AS position, language, year,
       repo_count, stars_sum
FROM ({_REPORT_CELLS}) c
"""

VIEW_STAR_AVERAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY year, avg_stars DESC, language) AS INTEGER) AS position, *
FROM (SELECT language, year, stars_sum AS total_stars, repo_count,
             round_even(CAST(stars_sum AS DOUBLE) / repo_count * 100, 0) / 100 + 0.0 AS avg_stars
      FROM ({_REPORT_CELLS}) c) s
"""

VIEW_GROWTH_RATES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY year, growth_pct DESC, language) AS INTEGER) AS position, *
FROM (SELECT language, year, repo_count, stars_sum, prev_year_count, prev_year_stars,
             CASE WHEN prev_year_count > 0 THEN CAST(printf('%.2f',
                  CAST(repo_count - prev_year_count AS DOUBLE) / prev_year_count * 100) AS DOUBLE) + 0.0 END
               AS growth_pct,
             CASE WHEN prev_year_stars > 0 THEN CAST(printf('%.2f',
                  CAST(stars_sum - prev_year_stars AS DOUBLE) / prev_year_stars * 100) AS DOUBLE) + 0.0 END
               AS growth_stars_pct
      FROM (SELECT *, lag(repo_count) OVER w AS prev_year_count, lag(stars_sum) OVER w AS prev_year_stars
            FROM ({_REPORT_CELLS}) c WINDOW w AS (PARTITION BY language ORDER BY year)) s) g
WHERE growth_pct IS NOT NULL
"""

VIEW_TOP_LANGUAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY year, repo_count DESC, language) AS INTEGER) AS position, *
FROM (SELECT language, year, repo_count, total_stars,
             CASE WHEN repo_count = 0 THEN NULL
                  ELSE round_even(CAST(total_stars AS DOUBLE) / repo_count, 0) + 0.0 END AS avg_stars
      FROM (SELECT language, created_year AS year, count(id) AS repo_count,
                   CAST(coalesce(sum(stars), 0) AS BIGINT) AS total_stars
            FROM repo_snapshot WHERE language IS NOT NULL AND created_year IS NOT NULL
            GROUP BY language, created_year) c) s
"""

VIEW_TOPIC_TRENDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, year, topic) AS INTEGER) AS position, topic, year, count
FROM (SELECT topic, year, count(*) AS count
      FROM (SELECT unnest(list_filter(topics, lambda t: t IS NOT NULL AND t <> '')) AS topic, created_year AS year
            FROM repo_snapshot WHERE created_year IS NOT NULL AND created_year <> 0 AND topics IS NOT NULL) o
      GROUP BY topic, year HAVING count(*) >= 5) c
"""

VIEW_MARKET_SHARE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY year, coalesce(share_pct_stars, share_pct, 0) DESC, language)
            AS INTEGER) AS position, *
FROM (SELECT language, year, lang_count, star_sum, year_total, year_star_total,
             CASE WHEN year_total = 0 THEN NULL
                  ELSE round_even(CAST(lang_count AS DOUBLE) / year_total * 100 * 100, 0) / 100 + 0.0 END
               AS share_pct,
             CASE WHEN year_star_total = 0 THEN NULL
                  ELSE round_even(CAST(star_sum AS DOUBLE) / year_star_total * 100 * 100, 0) / 100 + 0.0 END
               AS share_pct_stars
      FROM (SELECT language, year, repo_count AS lang_count, stars_sum AS star_sum,
                   CAST(sum(repo_count) OVER (PARTITION BY year) AS BIGINT) AS year_total,
                   CAST(sum(stars_sum) OVER (PARTITION BY year) AS BIGINT) AS year_star_total
            FROM ({_REPORT_CELLS}) c) s) m
"""

VIEW_TOP_REPOS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY stars DESC, name ASC NULLS LAST, id ASC) AS INTEGER) AS position,
       name, language, year, stars, forks
FROM (SELECT id, name, language, coalesce(created_year, 0) AS year, coalesce(stars, 0) AS stars,
             coalesce(forks, 0) AS forks
      FROM repo_snapshot ORDER BY coalesce(stars, 0) DESC, name ASC NULLS LAST, id ASC LIMIT 20) t
"""
