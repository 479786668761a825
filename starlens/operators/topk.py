"""Top-k operators.

Global top-k uses ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: every partition keeps its own k best rows, so only
k rows per partition ever reach the final merge.

Top-n *per group* must survive a group holding a third of all rows.  It runs
in two stages: first within (group, salt) where the salt comes from the input
partition, then within the group over the at most ``n * salt_buckets``
survivors.  Spark additionally inserts a partial ``WindowGroupLimit`` before
each shuffle (for n up to ``spark.sql.optimizer.windowGroupLimitThreshold``),
so map tasks forward at most n rows per group and salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.text import owner_of
from starlens.operators.cleaning import REPORT, check_profile, has_cell

TOP_REPOS_K = 20
COHORT_SAMPLE_N = 1000
PORTFOLIO_LIMIT = 100
SALT_BUCKETS = 64


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int,
                    rank_col: str = "rank",
                    salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Keep the first ``n`` rows of every group of ``keys`` in ``order``.

    ``order`` must be a total order within a group (end it with a unique
    column).  A hot group is spread over ``salt_buckets`` tasks in the first
    stage by input partition, so each input task hands on ``n`` rows of a group
    at most.
    """
    salt = F.pmod(F.spark_partition_id(), F.lit(salt_buckets))
    first = Window.partitionBy(*keys, "_salt").orderBy(*order)
    second = Window.partitionBy(*keys).orderBy(*order)
    survivors = (df.withColumn("_salt", salt)
                 .withColumn("_stage_rank", F.row_number().over(first))
                 .where(F.col("_stage_rank") <= n)
                 .drop("_salt", "_stage_rank"))
    return (survivors.withColumn(rank_col, F.row_number().over(second).cast("int"))
            .where(F.col(rank_col) <= n))


def top_repos(repos: DataFrame, profile: str = REPORT, k: int = TOP_REPOS_K) -> DataFrame:
    """The ``k`` most-starred repositories.

    ``report``: all rows, null stars read as 0, null year and forks shown as
    0, null languages kept.  ``strict``: only rows with a language and year,
    values as stored, null stars last.  Ties go to the smaller name (nulls
    last), then the smaller id.
    """
    if check_profile(profile) == REPORT:
        stars = F.coalesce(F.col("stars"), F.lit(0).cast("bigint"))
        return (repos.select("id", "name", "language",
                             F.coalesce(F.col("created_year"), F.lit(0)).alias("year"),
                             stars.alias("stars"),
                             F.coalesce(F.col("forks"), F.lit(0).cast("bigint")).alias("forks"))
                .orderBy(F.desc("stars"), F.asc_nulls_last("name"), F.asc("id"))
                .limit(k).drop("id"))
    return (repos.where(has_cell(repos))
            .select("id", "name", "language", F.col("created_year").alias("year"), "stars", "forks")
            .orderBy(F.desc_nulls_last("stars"), F.asc_nulls_last("name"), F.asc("id"))
            .limit(k).drop("id"))


def top_per_cohort(repos: DataFrame, n: int = COHORT_SAMPLE_N) -> DataFrame:
    """The ``n`` most-starred repositories of every (language, year) cell,
    with their 1-based rank: the sample a star-sorted, capped search returns."""
    cells = repos.where(has_cell(repos)).select(
        "id", "language", F.col("created_year").alias("year"), "stars")
    return top_n_per_group(cells, ["language", "year"],
                           [F.desc_nulls_last("stars"), F.asc("id")], n)


def owner_portfolio(profiles: DataFrame, repos: DataFrame,
                    limit: int = PORTFOLIO_LIMIT, owners: list[str] | None = None) -> DataFrame:
    """Each profile with up to ``limit`` of its repositories, most-starred
    first (null stars last, then smaller id).

    A repository's owner is the part of its name before the first ``/``.
    Owners are reduced to their top ``limit`` repositories before anything is
    collected, so an owner of millions of repositories still yields one
    bounded array.  Profiles without repositories get an empty array.
    With ``owners``, only those logins are looked up; an unknown login gives
    no row.
    """
    if owners is not None:
        profiles = profiles.where(F.col("login").isin(list(owners)))
        repos = repos.where(owner_of(F.col("name")).isin(list(owners)))
    owned = (repos.select(owner_of(F.col("name")).alias("owner"), "id", "name", "language", "stars")
             .where(F.col("owner").isNotNull()))
    kept = top_n_per_group(owned, ["owner"], [F.desc_nulls_last("stars"), F.asc("id")],
                           limit, rank_col="_place")
    arrays = kept.groupBy("owner").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("_place").alias("place"),
            F.struct("id", "name", "language", "stars").alias("repo")))).alias("_ranked"))
    arrays = arrays.select("owner", F.transform("_ranked", lambda e: e["repo"]).alias("repos"))
    empty = F.array().cast("array<struct<id:bigint,name:string,language:string,stars:bigint>>")
    return (profiles.select("login", "user_id")
            .join(arrays, profiles["login"] == arrays["owner"], "left")
            .select("login", "user_id", F.coalesce(F.col("repos"), empty).alias("repos")))


# Reference SQL (DuckDB) over the repository table.
TOP_REPOS_SQL = """
SELECT name, language, coalesce(created_year, 0) AS year, coalesce(stars, 0) AS stars,
       coalesce(forks, 0) AS forks
FROM repo_snapshot ORDER BY coalesce(stars, 0) DESC, name ASC NULLS LAST, id ASC LIMIT 20
"""

TOP_REPOS_STRICT_SQL = """
SELECT name, language, created_year AS year, stars, forks
FROM repo_snapshot WHERE language IS NOT NULL AND created_year IS NOT NULL
ORDER BY stars DESC NULLS LAST, name ASC NULLS LAST, id ASC LIMIT 20
"""

TOP_PER_COHORT_SQL = """
SELECT id, language, year, stars, rank FROM (
  SELECT id, language, created_year AS year, stars,
         CAST(row_number() OVER (PARTITION BY language, created_year
                                 ORDER BY stars DESC NULLS LAST, id ASC) AS INTEGER) AS rank
  FROM repo_snapshot WHERE language IS NOT NULL AND created_year IS NOT NULL) r
WHERE rank <= 1000
"""

OWNER_PORTFOLIO_SQL = """
WITH owned AS (
  SELECT split_part(name, '/', 1) AS owner, id, name, language, stars,
         row_number() OVER (PARTITION BY split_part(name, '/', 1)
                            ORDER BY stars DESC NULLS LAST, id ASC) AS place
  FROM repo_snapshot WHERE name IS NOT NULL AND strpos(name, '/') > 0),
arrays AS (
  SELECT owner, list({'id': id, 'name': name, 'language': language, 'stars': stars} ORDER BY place) AS repos
  FROM owned WHERE place <= 100 GROUP BY owner)
SELECT p.login, p.user_id,
       coalesce(a.repos, CAST([] AS STRUCT(id BIGINT, name VARCHAR, language VARCHAR, stars BIGINT)[])) AS repos
FROM profiles p LEFT JOIN arrays a ON p.login = a.owner
"""
