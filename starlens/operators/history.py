"""What the write log tells about repositories over time.

Order is always that of ``written_at``, then ``write_id``, however late a write
arrived.  A busy repository is reduced to one row per day or month before rows of
the same repository meet in a window, so no task gets all of its writes.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.merge import COLLECTOR, FETCHER
from starlens.operators.topk import top_n_per_group
from starlens.operators.writelog import repo_writes

TRENDING = 20
VERSIONED = ["full_name", "language", "year", "topics", "stars", "forks", "description", "watchers", "open_issues"]


def _order() -> Column:
    return F.struct("written_at", "write_id")


def _facts(writes: DataFrame) -> DataFrame:
    """Writes with one meaning of full_name and year for both ingesters."""
    fetched = F.col("ingester") == FETCHER
    return writes.withColumns({"full_name": F.when(fetched, F.col("name")).otherwise(F.col("full_name")),
                               "year": F.when(fetched, F.col("created_year")).otherwise(F.col("year"))})


def _day(at: str) -> Column:
    return F.floor(F.unix_seconds(at) / 86_400).cast("int")


def _monthly(writes: DataFrame) -> DataFrame:
    """Per repository and UTC month with observed stars: the first ones, the last
    observation, and the stars at the end of the month before (null if none)."""
    seen = _facts(repo_writes(writes)).where("stars is not null")
    months = (seen.groupBy("id", F.trunc(F.date_from_unix_date(_day("written_at")), "month").alias("month"))
              .agg(F.min_by("stars", _order()).alias("first_stars"),
                   F.max_by(F.struct("full_name", "language", "stars"), _order()).alias("last")))
    return months.withColumn("before", F.lag("last").over(Window.partitionBy("id").orderBy("month")))


def trending_repos(writes: DataFrame, n: int = TRENDING) -> DataFrame:
    """Per month, the ``n`` repositories that gained the most stars.

    Gains from one observation to the next add up to the difference between the
    last ones of two months; a repository's first observation gains nothing.
    """
    gained = F.col("last.stars") - F.coalesce("before.stars", "first_stars")
    rows = _monthly(writes).select("month", "id", "last.*", gained.alias("stars_gained")).where("stars_gained > 0")
    top = top_n_per_group(rows, ["month"], [F.desc("stars_gained"), F.asc("id")], n)
    return top.select("month", "rank", "id", "full_name", "language", "stars", "stars_gained")


def monthly_language_stars(writes: DataFrame) -> DataFrame:
    """Per month and language: repositories known by then, their stars, and what those
    known a month before have gained.

    A repository counts from month to month without a row of its own: it is added
    where its state begins and taken off where the next one does, and these changes
    are summed over the months of each language.
    """
    rows = _monthly(writes)
    change = lambda state, sign, gained: F.struct(
        F.col(f"{state}.language").alias("language"), F.lit(sign).alias("repos"),
        (sign * F.col(f"{state}.stars")).alias("stars"), gained.alias("gained"))
    changes = F.array(change("last", 1, F.coalesce(F.col("last.stars") - F.col("before.stars"), F.lit(0))),
                      F.when(F.col("before").isNotNull(), change("before", -1, F.lit(0).cast("long"))))
    sums = (rows.select("month", F.explode(F.array_compact(changes)).alias("c")).groupBy("month", "c.language")
            .agg(F.sum("c.repos").alias("repos"), F.sum("c.stars").alias("stars"), F.sum("c.gained").alias("gained"))
            .withColumn("_last", F.max("month").over(Window.partitionBy())).where("language is not null"))
    following = F.lead("month").over(Window.partitionBy("language").orderBy("month"))
    so_far = Window.partitionBy("language").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A language's totals stand until its next change, or to the end.
    until = F.coalesce(F.add_months("_next", -1), "_last")
    return (sums.withColumns({"_next": following, "repos": F.sum("repos").over(so_far), "stars": F.sum("stars").over(so_far)})
            .where("repos > 0")
            .withColumn("_month", F.explode(F.sequence("month", until, F.expr("interval 1 month"))))
            .select(F.col("_month").alias("month"), "language", "repos", F.col("stars").alias("stars_sum"),
                    F.when(F.col("_month") == F.col("month"), F.col("gained")).otherwise(0).alias("stars_gained")))


def cohort_star_velocity(writes: DataFrame) -> DataFrame:
    """Per language and creation year, the exact median of the stars that repositories
    gained per day between their first and last observation, if those are of different
    runs and times.

    Only values near the middle are sorted: those below a sketch's 49th percentile
    are just counted, those above its 51st left out.
    """
    seen = _facts(repo_writes(writes)).where("stars is not null")
    point = F.struct("written_at", "stars", "language", "year")
    ends = seen.groupBy("id").agg(F.min_by(point, _order()).alias("a"), F.max_by(point, _order()).alias("b"),
                                  (F.min("run_id") < F.max("run_id")).alias("runs"))
    days = (F.unix_micros("b.written_at") - F.unix_micros("a.written_at")) / F.lit(86_400e6)
    speeds = (ends.where("runs and a.written_at < b.written_at and b.language is not null and b.year is not null")
              .select("b.language", "b.year", ((F.col("b.stars") - F.col("a.stars")) / days).alias("v")))
    cohort = ["language", "year"]
    middle = speeds.groupBy(*cohort).agg(F.count("*").alias("repos"), F.percentile_approx("v", [0.49, 0.51], 10_000).alias("m"))
    counts = (speeds.groupBy(*cohort, "v").agg(F.count("*").alias("n")).join(middle, cohort).where("v <= m[1]")
              .groupBy(*cohort, "repos", F.expr("if(v < m[0], null, v)").alias("v")).agg(F.sum("n").alias("n")))
    so_far = Window.partitionBy(*cohort).orderBy(F.asc_nulls_first("v")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at = lambda rank: F.max(F.when((F.col("upto") >= rank) & (F.col("upto") - F.col("n") < rank), F.col("v")))
    return (counts.withColumn("upto", F.sum("n").over(so_far)).groupBy(*cohort, "repos")
            .agg(((at(F.expr("(repos + 1) div 2")) + at(F.expr("repos div 2 + 1"))) / 2).alias("median_stars_per_day")))


def store_reconciliation(writes: DataFrame) -> DataFrame:
    """Per repository, which ingester's store holds it and on which facts they disagree."""
    last = lambda who: F.max_by(F.struct("full_name", "language", "year", "stars"), F.when(F.col("ingester") == who, _order())).alias(who)
    both = _facts(writes.where("id is not null")).groupBy("id").agg(last(FETCHER), last(COLLECTOR))
    held = F.when(F.col(COLLECTOR).isNull(), FETCHER).when(F.col(FETCHER).isNull(), COLLECTOR).otherwise("both")
    apart = F.array_compact(F.array(*(F.when(~F.col(f"{FETCHER}.{f}").eqNullSafe(F.col(f"{COLLECTOR}.{f}")), f)
                                      for f in ("full_name", "language", "year"))))
    return (both.where(F.col(FETCHER).isNotNull() | F.col(COLLECTOR).isNotNull()).withColumn("held_by", held)
            .select("id", "held_by", F.when(F.col("held_by") == "both", apart).otherwise(F.array().cast("array<string>")).alias("differs"),
                    F.col(f"{FETCHER}.stars").alias("fetcher_stars"), F.col(f"{COLLECTOR}.stars").alias("collector_stars")))


def repo_history(writes: DataFrame) -> DataFrame:
    """Each repository's dated versions: valid from the write that changed it up to, but
    not including, ``valid_to``, which is null for the current one."""
    states = (_facts(writes.where("id is not null")).groupBy("id", F.col("written_at").alias("valid_from"))
              .agg(F.max_by(F.struct(*VERSIONED), "write_id").alias("state")))
    versions = _beside(states, "state", "_old").where("not state <=> _old").drop("_old")
    return _beside(versions, "valid_from", "valid_to", later=True).select("id", "valid_from", "valid_to", "state.*")


def as_of(history: DataFrame, moment: datetime.datetime) -> DataFrame:
    """The repository table as it was at a moment, from ``repo_history``."""
    at = F.lit(moment)
    return (history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
            .drop("valid_from", "valid_to"))


def _beside(rows: DataFrame, value: str, name: str, later: bool = False) -> DataFrame:
    """Add the value of the same id's row before by valid_from, or of the one after:
    the nearest within its day, else the end of the nearest other day."""
    order, end = (F.desc, F.min_by) if later else (F.asc, F.max_by)
    rows = rows.withColumn("_day", _day("valid_from"))
    days = rows.groupBy("id", "_day").agg(end(value, "valid_from").alias("_end"))
    days = days.select("id", "_day", F.lag("_end").over(Window.partitionBy("id").orderBy(order("_day"))).alias("_far"))
    near = F.lag(value).over(Window.partitionBy("id", "_day").orderBy(order("valid_from")))
    return rows.withColumn("_near", near).join(days, ["id", "_day"]).withColumn(name, F.coalesce("_near", "_far")).drop("_day", "_near", "_far")


# Reference SQL (DuckDB) over the write log.
_WRITES = """(SELECT DISTINCT ON (write_id) write_id, run_id, ingester, written_at, id, language, topics, stars, forks,
  description, watchers, open_issues, CASE WHEN ingester = 'fetcher' THEN name ELSE full_name END AS full_name,
  CASE WHEN ingester = 'fetcher' THEN created_year ELSE year END AS year,
  CAST(date_trunc('month', written_at) AS DATE) AS month
  FROM repo_writes WHERE id IS NOT NULL)"""
_IN_ORDER = "PARTITION BY id ORDER BY written_at, write_id"

TRENDING_REPOS_SQL = f"""
WITH o AS (SELECT *, stars - lag(stars) OVER ({_IN_ORDER}) AS gain FROM {_WRITES} w WHERE stars IS NOT NULL),
m AS (SELECT month, id, last(full_name ORDER BY written_at, write_id) AS full_name, last(language ORDER BY written_at, write_id) AS language,
             last(stars ORDER BY written_at, write_id) AS stars, CAST(sum(gain) AS BIGINT) AS stars_gained FROM o GROUP BY month, id)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY stars_gained DESC, id) AS INTEGER) AS rank,
       id, full_name, language, stars, stars_gained
FROM m WHERE stars_gained > 0 QUALIFY rank <= {TRENDING}
"""

MONTHLY_LANGUAGE_STARS_SQL = f"""
WITH o AS (SELECT * FROM {_WRITES} w WHERE stars IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM o),
states AS (SELECT m.month, o.id, o.language, o.stars FROM months m JOIN o ON o.month <= m.month
           QUALIFY row_number() OVER (PARTITION BY m.month, o.id ORDER BY written_at DESC, write_id DESC) = 1),
gains AS (SELECT *, stars - lag(stars) OVER (PARTITION BY id ORDER BY month) AS gain FROM states)
SELECT month, language, count(*) AS repos, CAST(sum(stars) AS BIGINT) AS stars_sum, CAST(coalesce(sum(gain), 0) AS BIGINT) AS stars_gained
FROM gains WHERE language IS NOT NULL GROUP BY month, language
"""

COHORT_STAR_VELOCITY_SQL = f"""
WITH o AS (SELECT *, first_value(stars) OVER w AS s, first_value(written_at) OVER w AS t, min(run_id) OVER (PARTITION BY id) AS r,
                  max(run_id) OVER (PARTITION BY id) AS z FROM {_WRITES} x WHERE stars IS NOT NULL WINDOW w AS ({_IN_ORDER})),
ends AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, write_id DESC) = 1)
SELECT language, year, count(*) AS repos, median((stars - s) / ((epoch_us(written_at) - epoch_us(t)) / 86400e6)) AS median_stars_per_day
FROM ends WHERE r < z AND t < written_at AND language IS NOT NULL AND year IS NOT NULL GROUP BY language, year
"""

STORE_RECONCILIATION_SQL = f"""
WITH s AS (SELECT * FROM {_WRITES} w QUALIFY row_number() OVER (PARTITION BY id, ingester ORDER BY written_at DESC, write_id DESC) = 1),
f AS (SELECT * FROM s WHERE ingester = 'fetcher'), c AS (SELECT * FROM s WHERE ingester = 'collector')
SELECT coalesce(f.id, c.id) AS id, CASE WHEN c.id IS NULL THEN 'fetcher' WHEN f.id IS NULL THEN 'collector' ELSE 'both' END AS held_by,
       CASE WHEN f.id IS NULL OR c.id IS NULL THEN [] ELSE list_filter([
         CASE WHEN f.full_name IS DISTINCT FROM c.full_name THEN 'full_name' END,
         CASE WHEN f.language IS DISTINCT FROM c.language THEN 'language' END,
         CASE WHEN f.year IS DISTINCT FROM c.year THEN 'year' END], lambda x: x IS NOT NULL) END AS differs,
       f.stars AS fetcher_stars, c.stars AS collector_stars
FROM f FULL JOIN c ON f.id = c.id
"""

REPO_HISTORY_SQL = f"""
WITH w AS (SELECT *, {{{", ".join(f"'{c}': {c}" for c in VERSIONED)}}} AS state FROM {_WRITES} x
           QUALIFY row_number() OVER (PARTITION BY id, written_at ORDER BY write_id DESC) = 1),
v AS (SELECT *, row_number() OVER o AS n, lag(state) OVER o AS old FROM w WINDOW o AS ({_IN_ORDER}))
SELECT id, written_at AS valid_from, lead(written_at) OVER ({_IN_ORDER}) AS valid_to, {", ".join(VERSIONED)}
FROM v WHERE n = 1 OR state IS DISTINCT FROM old
"""
