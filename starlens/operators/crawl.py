"""Crawl diagnostics over landed search responses.

A *crawl* is one ingest run's paging through one (ingester, language, year)
request.  Failed requests are often retried, so a page number can have
several rows; some failures are never retried and leave a gap.  All
per-crawl results are grouped aggregates over per-(crawl, page) partials; a
crawl spans at most its plan's page cap plus retries, so the one window used
here (a crawl's last page) covers a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.sources.search import CRAWL_COLUMNS, PAGES_SQL, ITEMS_SQL, REQUEST_COLUMNS, page_items, with_items

PLAN_KEYS = ["ingester", "query_language", "query_year"]


def _plan_limits(plan: DataFrame) -> DataFrame:
    return plan.groupBy(*PLAN_KEYS).agg(F.max("max_pages").alias("max_pages"),
                                        F.max("per_page").alias("per_page"))


def crawl_coverage(pages: DataFrame, plan: DataFrame) -> DataFrame:
    """Per crawl: requests, failed requests, items received, the last page
    with items, and whether the paged result was collected completely.

    Complete means every page from 1 to the last page has a usable response
    and the crawl ended: the last page is the plan's page cap, or a usable
    response for it was short (fewer than ``per_page`` items), or a later
    page came back empty or with status 422 (past the result cap).
    """
    rows = with_items(pages)
    usable, n = F.col("_usable"), F.col("_n")
    per_page = (rows.groupBy(*CRAWL_COLUMNS, "page").agg(
        F.count(F.lit(1)).alias("_requests"),
        F.count(F.when(~usable, 1)).alias("_failed"),
        F.coalesce(F.sum(F.when(usable, n)), F.lit(0)).alias("_items"),
        F.max(usable).alias("_has_usable"),
        F.max(usable & (n > 0)).alias("_has_items"),
        F.min(F.when(usable, n)).alias("_fewest"),
        F.max((usable & (n == 0)) | (F.col("status") == 422)).alias("_ends"))
        .join(_plan_limits(plan), PLAN_KEYS, "left"))
    crawl = Window.partitionBy(*CRAWL_COLUMNS)
    last = F.coalesce(F.max(F.when(F.col("_has_items"), F.col("page"))).over(crawl), F.lit(0))
    per_page = per_page.withColumn("_last", last)
    page, last_page = F.col("page"), F.col("_last")
    agg = per_page.groupBy(*CRAWL_COLUMNS).agg(
        F.sum("_requests").alias("requests"),
        F.sum("_failed").alias("failed"),
        F.sum("_items").alias("items"),
        F.max("_last").cast("int").alias("last_page"),
        F.count(F.when(F.col("_has_usable") & (page >= 1) & (page <= last_page), 1)).alias("_covered"),
        F.max(F.when(page == last_page, F.col("_fewest") < F.col("per_page"))).alias("_short"),
        F.max(F.when(page > last_page, F.col("_ends"))).alias("_later_end"),
        F.max("max_pages").alias("_max_pages"))
    ended = (F.coalesce(F.col("last_page") == F.col("_max_pages"), F.lit(False))
             | F.coalesce(F.col("_short"), F.lit(False))
             | F.coalesce(F.col("_later_end"), F.lit(False)))
    return agg.select(*CRAWL_COLUMNS, "requests", "failed", "items", "last_page",
                      ((F.col("_covered") == F.col("last_page")) & ended).alias("complete"))


def page_retries(pages: DataFrame) -> DataFrame:
    """Requests made more than once, with their attempts and the status of
    the last attempt (by fetched_at, then page_id)."""
    return (pages.groupBy(*REQUEST_COLUMNS).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by("status", F.struct("fetched_at", "page_id")).alias("final_status"))
        .where(F.col("attempts") >= 2))


def language_mismatch(pages: DataFrame) -> DataFrame:
    """How often items of usable responses carry no language, or a language
    other than the one requested (exact comparison), per ingester and
    requested language."""
    items = page_items(pages, usable_only=True)
    lang_type = F.schema_of_variant(F.try_variant_get(F.col("item"), "$.language", "variant"))
    lang = F.try_variant_get(F.col("item"), "$.language", "string")
    is_text = F.coalesce(lang_type == "STRING", F.lit(False))
    missing = F.coalesce(lang_type.isNull() | (lang_type == "VOID") | (is_text & (lang == "")), F.lit(True))
    other = is_text & (lang != "") & (lang != F.col("query_language"))
    return (items.groupBy("ingester", "query_language").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(missing, 1)).alias("missing"),
        F.count(F.when(other, 1)).alias("other"))
        .withColumn("other_share", F.col("other") / F.col("items")))


def page_outcomes(pages: DataFrame, plan: DataFrame) -> DataFrame:
    """One row per (crawl, page number): the counted (latest) row's
    ``page_id`` and item count, the largest ``total_count`` any usable
    response for the page reported, and whether the paging rule consumes
    the page.

    A page is consumed when its latest row is usable with at least one item,
    it is within the plan's page cap, and so is every page before it.  The
    running count of good pages equals the page number exactly while no page
    has been missing or bad, so no self-join or per-crawl collection is
    needed.
    """
    parsed = with_items(pages, with_total=True)
    latest = (parsed.groupBy(*REQUEST_COLUMNS).agg(
        F.max_by(F.struct("page_id", "_usable", "_n"), F.struct("fetched_at", "page_id")).alias("_row"),
        F.max(F.when(F.col("_usable"), F.col("_total"))).alias("_reported"))
        .join(_plan_limits(plan), PLAN_KEYS, "left"))
    good = (F.col("_row._usable") & (F.col("_row._n") >= 1) & (F.col("page") >= 1)
            & (F.col("max_pages").isNull() | (F.col("page") <= F.col("max_pages"))))
    upto = (Window.partitionBy(*CRAWL_COLUMNS).orderBy("page")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (latest.withColumn("_good", good)
            .withColumn("_seq", F.sum(F.when(F.col("_good"), 1).otherwise(0)).over(upto))
            .withColumn("_consumed", F.col("_good") & (F.col("page") == F.col("_seq"))))


def consumed_pages(pages: DataFrame, plan: DataFrame) -> DataFrame:
    """The pages a crawl actually consumes when it replays the ingesters'
    paging rule: from page 1, take the latest row of each page number; stop
    at the first page that is missing, unusable or empty, and never pass the
    plan's page cap."""
    return (page_outcomes(pages, plan).where(F.col("_consumed"))
            .select(*CRAWL_COLUMNS, "page", F.col("_row.page_id").alias("page_id"),
                    F.col("_row._n").cast("bigint").alias("items")))


def search_truncation(pages: DataFrame, plan: DataFrame) -> DataFrame:
    """How much of each crawled cohort was never collected, and why.

    Per crawl: ``reported_total`` is the largest ``total_count`` a usable
    response reported; ``cap`` is the plan's ``max_pages * per_page`` (a
    star-sorted search stops there); ``collected`` counts the items of the
    pages the crawl consumed.  ``beyond_cap`` is what the cap hid
    (reported_total - cap, at least 0) and ``lost_to_failures`` what failed
    or missing pages cost below the cap (least(reported_total, cap) -
    collected, at least 0).  Bodies are parsed once.
    """
    caps = plan.groupBy(*PLAN_KEYS).agg(
        F.max(F.col("max_pages").cast("bigint") * F.col("per_page")).alias("cap"))
    out = (page_outcomes(pages, plan).groupBy(*CRAWL_COLUMNS).agg(
        F.max("_reported").alias("reported_total"),
        F.coalesce(F.sum(F.when(F.col("_consumed"), F.col("_row._n"))), F.lit(0)).cast("bigint").alias("collected"))
        .join(caps, PLAN_KEYS, "left"))
    reachable = F.least(F.col("reported_total"), F.coalesce(F.col("cap"), F.col("reported_total")))
    return out.select(
        *CRAWL_COLUMNS, "reported_total", "cap", "collected",
        F.greatest(F.col("reported_total") - F.col("cap"), F.lit(0).cast("bigint")).alias("beyond_cap"),
        F.greatest(reachable - F.col("collected"), F.lit(0).cast("bigint")).alias("lost_to_failures"))


def plan_coverage(pages: DataFrame, plan: DataFrame) -> DataFrame:
    """How well the landed crawls cover the plan, per (ingester, language,
    year) cell: ``planned`` says whether the cell is in the plan, ``runs`` is
    how many ingest runs the ingester made, ``runs_crawled`` how many of
    them requested the cell, and ``first_run``/``last_run`` the runs that
    did.  Cells crawled without being planned appear with ``planned`` false.

    Only grouped counts and key joins: no run is paired with every cell.
    """
    crawled = pages.groupBy(*PLAN_KEYS).agg(F.count_distinct("run_id").alias("runs_crawled"),
                                            F.min("run_id").alias("first_run"),
                                            F.max("run_id").alias("last_run"))
    runs = pages.groupBy("ingester").agg(F.count_distinct("run_id").alias("runs"))
    planned = plan.select(*PLAN_KEYS).distinct().withColumn("planned", F.lit(True))
    return (planned.join(crawled, PLAN_KEYS, "full_outer")
            .join(runs, "ingester", "left")
            .select(*PLAN_KEYS, F.coalesce(F.col("planned"), F.lit(False)).alias("planned"),
                    F.coalesce(F.col("runs"), F.lit(0)).cast("bigint").alias("runs"),
                    F.coalesce(F.col("runs_crawled"), F.lit(0)).cast("bigint").alias("runs_crawled"),
                    "first_run", "last_run"))


def crawl_plan_gaps(log: DataFrame, plan: DataFrame) -> DataFrame:
    """Where ingest runs and plan differ: planned cells that a run of their ingester
    didn't crawl (gap ``missing``) and cells crawled outside the plan (``unplanned``).

    ``never_crawled`` marks cells that no run crawled.  An ingester without any run
    misses all of its cells once, with run_id null.
    """
    crawled = log.select("run_id", *PLAN_KEYS).distinct()
    planned = plan.select(*PLAN_KEYS).distinct()
    ever = crawled.select(*PLAN_KEYS, F.lit(False).alias("never_crawled")).distinct()
    missing = (planned.join(ever, PLAN_KEYS, "left").join(log.select("run_id", "ingester").distinct(), "ingester", "left")
               .join(crawled, ["run_id", *PLAN_KEYS], "left_anti"))
    unplanned = crawled.join(planned, PLAN_KEYS, "left_anti")
    row = lambda gap, never: ["run_id", *PLAN_KEYS, F.lit(gap).alias("gap"), never.alias("never_crawled")]
    return (missing.select(*row("missing", F.coalesce("never_crawled", F.lit(True))))
            .unionByName(unplanned.select(*row("unplanned", F.lit(False)))))


# Reference SQL (DuckDB).
CRAWL_PLAN_GAPS_SQL = """
WITH p AS (SELECT DISTINCT ingester, query_language, query_year FROM crawl_plan),
c AS (SELECT DISTINCT run_id, ingester, query_language, query_year FROM crawl_log),
r AS (SELECT DISTINCT run_id, ingester FROM crawl_log)
SELECT r.run_id, p.*, 'missing' AS gap, (p.ingester, query_language, query_year) NOT IN
       (SELECT (ingester, query_language, query_year) FROM c) AS never_crawled
FROM p LEFT JOIN r ON r.ingester = p.ingester
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.run_id = r.run_id AND c.ingester = p.ingester
                  AND c.query_language = p.query_language AND c.query_year = p.query_year)
UNION ALL
SELECT c.*, 'unplanned', false FROM c ANTI JOIN p USING (ingester, query_language, query_year)
"""

PAGE_RETRIES_SQL = """
SELECT run_id, ingester, query_language, query_year, page, count(*) AS attempts,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       arg_max(status, (fetched_at, page_id)) AS final_status
FROM search_pages GROUP BY run_id, ingester, query_language, query_year, page HAVING count(*) >= 2
"""

_P = f"""(SELECT *, status = 200 AND has_items AS usable FROM {PAGES_SQL} q)"""
_PLAN = """(SELECT ingester, query_language, query_year, max(max_pages) AS max_pages, max(per_page) AS per_page
           FROM crawl_plan GROUP BY ALL)"""

CRAWL_COVERAGE_SQL = f"""
WITH pg AS (SELECT run_id, ingester, query_language, query_year, page, count(*) AS requests,
                   count(*) FILTER (WHERE NOT usable) AS failed,
                   coalesce(sum(n) FILTER (WHERE usable), 0) AS items,
                   bool_or(usable) AS has_usable, bool_or(usable AND n > 0) AS has_items,
                   min(n) FILTER (WHERE usable) AS fewest,
                   bool_or((usable AND n = 0) OR status = 422) AS ends
            FROM {_P} p GROUP BY ALL),
lp AS (SELECT pg.*, pl.max_pages, pl.per_page,
              coalesce(max(CASE WHEN has_items THEN page END)
                       OVER (PARTITION BY run_id, pg.ingester, pg.query_language, pg.query_year), 0) AS last_page
       FROM pg LEFT JOIN {_PLAN} pl USING (ingester, query_language, query_year))
SELECT run_id, ingester, query_language, query_year, CAST(sum(requests) AS BIGINT) AS requests,
       CAST(sum(failed) AS BIGINT) AS failed, CAST(sum(items) AS BIGINT) AS items,
       CAST(max(last_page) AS INTEGER) AS last_page,
       (count(*) FILTER (WHERE has_usable AND page BETWEEN 1 AND last_page) = max(last_page))
       AND (coalesce(max(last_page) = max(max_pages), false)
            OR coalesce(bool_or(CASE WHEN page = last_page THEN fewest < per_page END), false)
            OR coalesce(bool_or(CASE WHEN page > last_page THEN ends END), false)) AS complete
FROM lp GROUP BY run_id, ingester, query_language, query_year
"""

LANGUAGE_MISMATCH_SQL = f"""
SELECT ingester, query_language, count(*) AS items,
       count(*) FILTER (WHERE lt IS NULL OR lt = 'NULL' OR (lt = 'VARCHAR' AND lang = '')) AS missing,
       count(*) FILTER (WHERE lt = 'VARCHAR' AND lang <> '' AND lang <> query_language) AS other,
       CAST(count(*) FILTER (WHERE lt = 'VARCHAR' AND lang <> '' AND lang <> query_language) AS DOUBLE)
         / count(*) AS other_share
FROM (SELECT *, json_type(item, '$.language') AS lt, json_extract_string(item, '$.language') AS lang
      FROM {ITEMS_SQL} i WHERE status = 200) t
GROUP BY ingester, query_language
"""

CONSUMED_PAGES_SQL = f"""
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, ingester, query_language,
                                                             query_year, page
                                                             ORDER BY fetched_at DESC, page_id DESC) AS rn
                               FROM {_P} p) r WHERE rn = 1),
good AS (SELECT l.* FROM latest l LEFT JOIN {_PLAN} pl USING (ingester, query_language, query_year)
         WHERE usable AND n >= 1 AND page >= 1 AND (pl.max_pages IS NULL OR page <= pl.max_pages))
SELECT run_id, ingester, query_language, query_year, page, page_id, CAST(n AS BIGINT) AS items
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, ingester, query_language, query_year ORDER BY page) AS seq
      FROM good) g
WHERE page = seq
"""

SEARCH_TRUNCATION_SQL = f"""
WITH rep AS (SELECT run_id, ingester, query_language, query_year,
                    max(TRY_CAST(json_extract(body, '$.total_count') AS BIGINT)) AS reported_total
             FROM {_P} p WHERE usable GROUP BY ALL),
col AS (SELECT run_id, ingester, query_language, query_year, CAST(sum(items) AS BIGINT) AS collected
        FROM ({CONSUMED_PAGES_SQL}) c GROUP BY ALL),
caps AS (SELECT ingester, query_language, query_year, max(CAST(max_pages AS BIGINT) * per_page) AS cap
         FROM crawl_plan GROUP BY ALL),
crawls AS (SELECT DISTINCT run_id, ingester, query_language, query_year FROM search_pages)
SELECT k.run_id, k.ingester, k.query_language, k.query_year, r.reported_total, c.cap,
       coalesce(o.collected, 0) AS collected,
       greatest(r.reported_total - c.cap, 0) AS beyond_cap,
       greatest(least(r.reported_total, coalesce(c.cap, r.reported_total)) - coalesce(o.collected, 0), 0)
         AS lost_to_failures
FROM crawls k
LEFT JOIN rep r USING (run_id, ingester, query_language, query_year)
LEFT JOIN col o USING (run_id, ingester, query_language, query_year)
LEFT JOIN caps c USING (ingester, query_language, query_year)
"""

PLAN_COVERAGE_SQL = """
WITH crawled AS (SELECT ingester, query_language, query_year, count(DISTINCT run_id) AS runs_crawled,
                        min(run_id) AS first_run, max(run_id) AS last_run
                 FROM search_pages GROUP BY ALL),
runs AS (SELECT ingester, count(DISTINCT run_id) AS runs FROM search_pages GROUP BY ingester),
planned AS (SELECT DISTINCT ingester, query_language, query_year, true AS planned FROM crawl_plan),
cells AS (SELECT coalesce(p.ingester, c.ingester) AS ingester,
                 coalesce(p.query_language, c.query_language) AS query_language,
                 coalesce(p.query_year, c.query_year) AS query_year,
                 coalesce(p.planned, false) AS planned, c.runs_crawled, c.first_run, c.last_run
          FROM planned p FULL OUTER JOIN crawled c
            ON p.ingester = c.ingester AND p.query_language = c.query_language AND p.query_year = c.query_year)
SELECT cells.ingester, query_language, query_year, planned, CAST(coalesce(runs, 0) AS BIGINT) AS runs,
       CAST(coalesce(runs_crawled, 0) AS BIGINT) AS runs_crawled, first_run, last_run
FROM cells LEFT JOIN runs ON cells.ingester = runs.ingester
"""
