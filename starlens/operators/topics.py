"""Topic tag analyses.

Tags compare exactly: case, white space and Unicode matter, so ``ML`` and
``ml`` are different topics.  Occurrences are counted with Spark's partial
aggregation, so a tag carried by a third of all repositories is reduced on
the map side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.numeric import pct_change, pct_of, round_exact
from starlens.operators.cleaning import REPORT, explode_topics

MIN_TOPIC_COUNT = 5


def topic_counts(repos: DataFrame, profile: str = REPORT,
                 min_count: int = MIN_TOPIC_COUNT) -> DataFrame:
    """Occurrences per ``(topic, year)``, keeping groups with at least
    ``min_count``.  ``strict`` keeps null and '' as topics of their own."""
    return (explode_topics(repos, profile)
            .groupBy("topic", "year").agg(F.count(F.lit(1)).alias("count"))
            .where(F.col("count") >= min_count))


def topic_growth(repos: DataFrame) -> DataFrame:
    """Change in a topic's yearly occurrences from its previous observed
    year, rounded exactly to 2 places; every (topic, year) is kept."""
    counts = (explode_topics(repos, REPORT)
              .groupBy("topic", "year").agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("topic").orderBy("year")
    return (counts.withColumn("prev_count", F.lag("count").over(w))
            .withColumn("growth_pct", F.when(F.col("prev_count").isNotNull(),
                                             round_exact(pct_change(F.col("count"), F.col("prev_count")), 2))))


def topic_share(repos: DataFrame) -> DataFrame:
    """Share of a creation year's repositories that carry each topic.

    A repository counts once per topic however often the tag repeats in its
    array.  The year's repository count includes repositories without tags.
    """
    dated = repos.where(F.col("created_year").isNotNull() & (F.col("created_year") != 0))
    tags = F.array_distinct(F.filter("topics", lambda t: t.isNotNull() & (t != F.lit(""))))
    carriers = (dated.select("id", F.col("created_year").alias("year"), F.explode(tags).alias("topic"))
                .groupBy("topic", "year").agg(F.count(F.lit(1)).alias("repos")))
    per_year = dated.groupBy(F.col("created_year").alias("year")).agg(F.count(F.lit(1)).alias("year_repos"))
    return (carriers.join(per_year, "year")
            .select("topic", "year", "repos", "year_repos",
                    pct_of(F.col("repos"), F.col("year_repos")).alias("share_pct")))


def topic_language_lift(repos: DataFrame) -> DataFrame:
    """Which topics are characteristic of which language.

    Over repositories with a language, each counting a tag once: ``repos``
    carry the topic in the language; ``share_pct`` is their percentage of
    the language's repositories; ``lift`` is that share divided by the
    topic's share of all repositories with a language (above 1: the topic
    is over-represented in the language).
    """
    known = repos.where(F.col("language").isNotNull())
    tags = F.array_distinct(F.filter("topics", lambda t: t.isNotNull() & (t != F.lit(""))))
    pairs = (known.select("language", F.explode(tags).alias("topic"))
             .groupBy("topic", "language").agg(F.count(F.lit(1)).alias("repos")))
    per_topic = pairs.groupBy("topic").agg(F.sum("repos").alias("topic_repos"))
    per_language = (known.groupBy("language").agg(F.count(F.lit(1)).alias("language_repos"))
                    .withColumn("all_repos", F.sum("language_repos").over(Window.partitionBy())))
    return (pairs.join(per_topic, "topic").join(per_language, "language")
            .select("topic", "language", "repos", "language_repos",
                    pct_of(F.col("repos"), F.col("language_repos")).alias("share_pct"),
                    (F.col("repos").cast("double") / F.col("language_repos")
                     / (F.col("topic_repos").cast("double") / F.col("all_repos"))).alias("lift")))


_OCCURRENCES = """SELECT id, unnest(list_filter(topics, lambda t: t IS NOT NULL AND t <> '')) AS topic,
       created_year AS year
FROM repo_snapshot WHERE created_year IS NOT NULL AND created_year <> 0 AND topics IS NOT NULL"""

# Reference SQL (DuckDB) over the repository table.
EXPLODE_TOPICS_SQL = _OCCURRENCES

EXPLODE_TOPICS_STRICT_SQL = """
SELECT id, unnest(topics) AS topic, created_year AS year
FROM repo_snapshot WHERE language IS NOT NULL AND created_year IS NOT NULL
"""

TOPIC_COUNTS_SQL = f"""
SELECT topic, year, count(*) AS count FROM ({_OCCURRENCES}) o
GROUP BY topic, year HAVING count(*) >= 5
"""

TOPIC_COUNTS_STRICT_SQL = f"""
SELECT topic, year, count(*) AS count FROM ({EXPLODE_TOPICS_STRICT_SQL}) o
GROUP BY topic, year HAVING count(*) >= 5
"""

TOPIC_GROWTH_SQL = f"""
SELECT topic, year, count, prev_count,
       CASE WHEN prev_count IS NOT NULL THEN CAST(printf('%.2f',
            CAST(count - prev_count AS DOUBLE) / prev_count * 100) AS DOUBLE) + 0.0 END AS growth_pct
FROM (SELECT topic, year, count, lag(count) OVER (PARTITION BY topic ORDER BY year) AS prev_count
      FROM (SELECT topic, year, count(*) AS count FROM ({_OCCURRENCES}) o GROUP BY topic, year) c) s
"""

TOPIC_SHARE_SQL = """
SELECT t.topic, t.year, t.repos, y.year_repos, CAST(t.repos AS DOUBLE) / y.year_repos * 100 AS share_pct
FROM (SELECT topic, year, count(DISTINCT id) AS repos
      FROM (SELECT id, unnest(list_distinct(list_filter(topics, lambda t: t IS NOT NULL AND t <> ''))) AS topic,
                   created_year AS year
            FROM repo_snapshot WHERE created_year IS NOT NULL AND created_year <> 0 AND topics IS NOT NULL) o
      GROUP BY topic, year) t
JOIN (SELECT created_year AS year, count(*) AS year_repos FROM repo_snapshot
      WHERE created_year IS NOT NULL AND created_year <> 0 GROUP BY created_year) y ON t.year = y.year
"""

TOPIC_LANGUAGE_LIFT_SQL = """
WITH known AS (SELECT * FROM repo_snapshot WHERE language IS NOT NULL),
pairs AS (SELECT topic, language, count(*) AS repos
          FROM (SELECT language, unnest(list_distinct(list_filter(topics, lambda t: t IS NOT NULL AND t <> '')))
                       AS topic FROM known) u GROUP BY ALL),
per_topic AS (SELECT topic, sum(repos) AS topic_repos FROM pairs GROUP BY topic),
per_language AS (SELECT language, count(*) AS language_repos, sum(count(*)) OVER () AS all_repos
                 FROM known GROUP BY language)
SELECT p.topic, p.language, p.repos, l.language_repos,
       CAST(p.repos AS DOUBLE) / l.language_repos * 100 AS share_pct,
       CAST(p.repos AS DOUBLE) / l.language_repos / (CAST(t.topic_repos AS DOUBLE) / l.all_repos) AS lift
FROM pairs p JOIN per_topic t USING (topic) JOIN per_language l USING (language)
"""
