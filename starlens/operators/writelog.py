"""Operators over the repository write log.

The log is at-least-once: a replayed delivery is an exact copy with the same
``write_id``, and ``write_id`` is the arrival order.  Event time is
``written_at``; about one write in fifty arrives weeks late, so "latest"
always means latest by ``(written_at, write_id)``, never by arrival.

Busy repositories are written very often, so no operator here puts all of one
repository's writes in a single task: per-repository results come from
partial aggregates (``max_by``/``min_by``/``count``), and the one prefix
computation (``stale_writes``) is split into fixed-size blocks of the
arrival sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.text import owner_of

# Width of an arrival-order block in ``stale_writes``: a block holds at most
# this many writes, whatever repository they belong to.
STALE_BLOCK_SIZE = 1 << 16


def dedupe_writes(writes: DataFrame) -> DataFrame:
    """One row per distinct ``write_id``; rows sharing one are copies."""
    return writes.dropDuplicates(["write_id"])


def repo_writes(writes: DataFrame) -> DataFrame:
    """Distinct writes that name a repository."""
    return dedupe_writes(writes.where(F.col("id").isNotNull()))


def _event_order() -> F.Column:
    return F.struct("written_at", "write_id")


def latest_write_per_repo(writes: DataFrame) -> DataFrame:
    """Per repository: how many distinct writes it had and which one is the
    latest by event time (``written_at``, then ``write_id``)."""
    last = F.max_by(F.struct("write_id", "ingester", "written_at"), _event_order())
    return (repo_writes(writes).groupBy("id")
            .agg(F.count(F.lit(1)).alias("writes"), last.alias("_last"))
            .select("id", "writes", "_last.write_id", "_last.ingester", "_last.written_at"))


def star_gains(writes: DataFrame) -> DataFrame:
    """Stars gained between a repository's first and last observation.

    Observations are distinct writes with a known star count; the gain can
    be negative or 0.
    """
    obs = repo_writes(writes).where(F.col("stars").isNotNull())
    point = F.struct("written_at", "stars")
    return (obs.groupBy("id")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.min_by(point, _event_order()).alias("_first"),
                 F.max_by(point, _event_order()).alias("_last"))
            .select("id", "observations",
                    F.col("_first.written_at").alias("first_written_at"),
                    F.col("_first.stars").alias("first_stars"),
                    F.col("_last.written_at").alias("last_written_at"),
                    F.col("_last.stars").alias("last_stars"),
                    (F.col("_last.stars") - F.col("_first.stars")).alias("star_gain")))


def stale_writes(writes: DataFrame, block_size: int = STALE_BLOCK_SIZE) -> DataFrame:
    """Writes that arrived after a newer write to the same repository.

    For each write, ``newer_seen_at`` is the largest ``written_at`` among the
    same repository's writes with a smaller ``write_id``; the write is stale
    when its own ``written_at`` is earlier.

    The running maximum is computed in two levels so that a repository with
    millions of writes is never one window partition: rows are grouped into
    (repository, arrival block) partitions of at most ``block_size`` writes,
    each block's maximum is prefix-combined per repository over the much
    smaller block summary, and each row combines its block's prefix with the
    running maximum inside its block.
    """
    rows = repo_writes(writes).select("write_id", "id", "written_at",
                                      F.expr(f"write_id div {int(block_size)}").alias("_block"))
    earlier_blocks = (rows.groupBy("id", "_block").agg(F.max("written_at").alias("_block_max"))
                      .withColumn("_before", F.max("_block_max").over(
                          Window.partitionBy("id").orderBy("_block")
                          .rowsBetween(Window.unboundedPreceding, -1)))
                      .select("id", "_block", "_before"))
    in_block = Window.partitionBy("id", "_block").orderBy("write_id").rowsBetween(
        Window.unboundedPreceding, -1)
    newer = F.greatest(F.col("_before"), F.max("written_at").over(in_block))
    return (rows.join(earlier_blocks, ["id", "_block"])
            .withColumn("newer_seen_at", newer)
            .where(F.col("written_at") < F.col("newer_seen_at"))
            .select("write_id", "id", "written_at", "newer_seen_at"))


def first_seen_per_run(writes: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Per ingest run and ingester: repositories written, and how many of
    them the log had never written in an earlier run (by run_id) and that
    were not already in ``known`` (a table of ids, e.g. the snapshot).

    Each repository is reduced to its first run with a partial ``min``
    aggregate, so a busy repository costs one row per map task.
    """
    distinct = repo_writes(writes)
    per_run = (distinct.groupBy("run_id", "ingester")
               .agg(F.count_distinct("id").alias("repos")))
    first = distinct.groupBy("id").agg(F.min("run_id").alias("first_run"))
    if known is not None:
        first = first.join(known.select("id").distinct(), "id", "left_anti")
    firsts = (distinct.select("id", "run_id", "ingester").distinct()
              .join(first.withColumnRenamed("first_run", "run_id"), ["id", "run_id"])
              .groupBy("run_id", "ingester").agg(F.count(F.lit(1)).alias("first_seen")))
    return (per_run.join(firsts, ["run_id", "ingester"], "left")
            .select("run_id", "ingester", "repos",
                    F.coalesce(F.col("first_seen"), F.lit(0).cast("bigint")).alias("first_seen")))


def owner_growth(writes: DataFrame) -> DataFrame:
    """Per owner and ingest run: repositories written in the run, the sum of
    their latest star counts in that run, and the change from the owner's
    previous run (by run_id) that wrote any of its repositories.

    The owner is a collector write's ``owner``, else the part of ``name``
    (or ``full_name``) before the first ``/``.  Writes without an owner are
    left out; those without stars count as written but not towards the stars.  Each (owner, run, repository) is reduced
    with a partial ``max_by`` first, so an owner of millions of repositories
    is never one task; the per-owner window then spans one row per run.
    """
    owner = F.coalesce(F.col("owner"), owner_of(F.col("name")), owner_of(F.col("full_name")))
    latest = (repo_writes(writes)
              .select(owner.alias("owner"), "run_id", "id", "stars", "written_at", "write_id")
              .where(F.col("owner").isNotNull())
              .groupBy("owner", "run_id", "id")
              .agg(F.max_by("stars", F.when(F.col("stars").isNotNull(), _event_order())).alias("stars")))
    per_run = latest.groupBy("owner", "run_id").agg(F.count(F.lit(1)).alias("repos"),
                                                     F.sum("stars").alias("stars"))
    w = Window.partitionBy("owner").orderBy("run_id")
    return (per_run.withColumn("prev_repos", F.lag("repos").over(w))
            .withColumn("prev_stars", F.lag("stars").over(w))
            .select("owner", "run_id", "repos", "stars",
                    (F.col("repos") - F.col("prev_repos")).alias("repos_change"),
                    (F.col("stars") - F.col("prev_stars")).alias("stars_change")))


# Reference SQL (DuckDB) over the write log.
_DISTINCT_WRITES = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY write_id) AS _k
                   FROM repo_writes) d WHERE _k = 1)"""

DEDUPE_WRITES_SQL = f"""
SELECT write_id, run_id, ingester, written_at, id, name, full_name, owner, html_url, description,
       language, created_year, year, topics, stars, forks, watchers, open_issues, size, created_at,
       updated_at, collected_at
FROM {_DISTINCT_WRITES} w
"""

LATEST_WRITE_PER_REPO_SQL = f"""
SELECT id, writes, write_id, ingester, written_at FROM (
  SELECT id, write_id, ingester, written_at, count(*) OVER (PARTITION BY id) AS writes,
         row_number() OVER (PARTITION BY id ORDER BY written_at DESC, write_id DESC) AS rn
  FROM {_DISTINCT_WRITES} w WHERE id IS NOT NULL) r
WHERE rn = 1
"""

STAR_GAINS_SQL = f"""
SELECT id, observations, first_written_at, first_stars, last_written_at, last_stars,
       last_stars - first_stars AS star_gain
FROM (SELECT id, count(*) AS observations,
             arg_min(written_at, (written_at, write_id)) AS first_written_at,
             arg_min(stars, (written_at, write_id)) AS first_stars,
             arg_max(written_at, (written_at, write_id)) AS last_written_at,
             arg_max(stars, (written_at, write_id)) AS last_stars
      FROM {_DISTINCT_WRITES} w WHERE id IS NOT NULL AND stars IS NOT NULL GROUP BY id) g
"""

STALE_WRITES_SQL = f"""
SELECT write_id, id, written_at, newer_seen_at FROM (
  SELECT write_id, id, written_at,
         max(written_at) OVER (PARTITION BY id ORDER BY write_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_seen_at
  FROM {_DISTINCT_WRITES} w WHERE id IS NOT NULL) s
WHERE written_at < newer_seen_at
"""

DAILY_WRITES_SQL = f"""
SELECT CAST(written_at AT TIME ZONE 'UTC' AS DATE) AS day, ingester, count(*) AS writes, count(DISTINCT id) AS repos
FROM {_DISTINCT_WRITES} w GROUP BY ALL
"""

WRITE_TALLY_SQL = f"""
SELECT ingester, language, CASE WHEN ingester = 'fetcher' THEN created_year ELSE year END AS year,
       count(*) AS writes, CAST(sum(stars) AS BIGINT) AS stars_sum
FROM {_DISTINCT_WRITES} w GROUP BY ALL
"""

FIRST_SEEN_PER_RUN_SQL = f"""
WITH w AS (SELECT DISTINCT id, run_id, ingester FROM {_DISTINCT_WRITES} d WHERE id IS NOT NULL),
first AS (SELECT id, min(run_id) AS first_run FROM w GROUP BY id
          HAVING id NOT IN (SELECT id FROM repo_snapshot)),
per_run AS (SELECT run_id, ingester, count(DISTINCT id) AS repos FROM w GROUP BY ALL),
firsts AS (SELECT w.run_id, w.ingester, count(*) AS first_seen FROM w JOIN first f
           ON w.id = f.id AND w.run_id = f.first_run GROUP BY ALL)
SELECT p.run_id, p.ingester, p.repos, coalesce(f.first_seen, 0) AS first_seen
FROM per_run p LEFT JOIN firsts f USING (run_id, ingester)
"""

OWNER_GROWTH_SQL = f"""
WITH w AS (SELECT *, coalesce(owner,
                     CASE WHEN strpos(name, '/') > 0 THEN split_part(name, '/', 1) END,
                     CASE WHEN strpos(full_name, '/') > 0 THEN split_part(full_name, '/', 1) END) AS who
           FROM {_DISTINCT_WRITES} d WHERE id IS NOT NULL),
latest AS (SELECT who, run_id, id, arg_max(stars, (written_at, write_id)) AS stars
           FROM w WHERE who IS NOT NULL GROUP BY ALL),
per_run AS (SELECT who AS owner, run_id, count(*) AS repos, CAST(sum(stars) AS BIGINT) AS stars
            FROM latest GROUP BY ALL)
SELECT owner, run_id, repos, stars,
       repos - lag(repos) OVER (PARTITION BY owner ORDER BY run_id) AS repos_change,
       stars - lag(stars) OVER (PARTITION BY owner ORDER BY run_id) AS stars_change
FROM per_run
"""
