"""Runnable jobs: each takes a session and the folder holding the Parquet
tables, and returns the query's result as a DataFrame.

These are the entry points a scheduler or notebook calls; they only wire
tables to operators, so all logic lives in ``starlens.operators`` and
friends.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators import as_of as A
from starlens.operators import breaks
from starlens.operators import bucketed as B
from starlens.operators import cells as C
from starlens.operators import cleaning as K
from starlens.operators import crawl as R
from starlens.operators import hidden
from starlens.operators import history as H
from starlens.operators import inference as N
from starlens.operators import ingest as I
from starlens.operators import merge as G
from starlens.operators import run_profiles, similar
from starlens.operators import sketches as S
from starlens.operators import summary as M
from starlens.operators import topic_sets
from starlens.operators import topics as P
from starlens.operators import topk as T
from starlens.operators import trends as W
from starlens.operators import writelog as L
from starlens.plans import publish
from starlens.plans import views as V
from starlens.session import checkpoint_root, scratch_path
from starlens.sources import ndjson, search, tables
from starlens.sources.store import write_new_table
from starlens.streaming import alerts as SA
from starlens.streaming import pages as SP
from starlens.streaming import writelog as SW


def _repos(spark: SparkSession, root: str) -> DataFrame:
    return tables.repo_snapshot(spark, root)


# Cleaning and profiles -----------------------------------------------------

def clean_strict(spark: SparkSession, root: str) -> DataFrame:
    """Repositories the strict analyses use: rows with a language and creation year, year renamed."""
    return K.clean_strict(_repos(spark, root))


def clean_report(spark: SparkSession, root: str) -> DataFrame:
    """Repositories for the default analyses: every row, missing stars as 0, year renamed."""
    return K.clean_report(_repos(spark, root))


def explode_topics(spark: SparkSession, root: str) -> DataFrame:
    """One row per topic tag occurrence (default rules: non-empty tags, dated rows, any language)."""
    return K.explode_topics(_repos(spark, root), K.REPORT)


def explode_topics_strict(spark: SparkSession, root: str) -> DataFrame:
    """One row per topic tag occurrence of rows with language and year, null and '' tags kept."""
    return K.explode_topics(_repos(spark, root), K.STRICT)


def record_count_strict(spark: SparkSession, root: str) -> DataFrame:
    """The number of repositories the strict analyses use."""
    return K.record_count_strict(_repos(spark, root))


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row description of the repository table: size, columns, years and a language sample."""
    return M.dataset_profile(_repos(spark, root))


# Cell analyses ---------------------------------------------------------------

def cell_stats(spark: SparkSession, root: str) -> DataFrame:
    """The shared per-(language, year) aggregate: rows, ids, known stars and their sum."""
    return C.cell_stats(_repos(spark, root))


def lang_year_counts(spark: SparkSession, root: str) -> DataFrame:
    """Repository count and star total per language and creation year (default rules)."""
    return C.lang_year_counts(_repos(spark, root), K.REPORT)


def lang_year_counts_strict(spark: SparkSession, root: str) -> DataFrame:
    """Repository count and star total per language and creation year (strict rules)."""
    return C.lang_year_counts(_repos(spark, root), K.STRICT)


def star_averages(spark: SparkSession, root: str) -> DataFrame:
    """Total, count and mean stars per cell, missing stars as 0, mean to 2 places."""
    return C.star_averages(_repos(spark, root))


def star_means(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded mean of the known stars per cell."""
    return C.star_means(_repos(spark, root))


def top_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per cell: non-null id count, star total and whole-number mean."""
    return C.top_languages(_repos(spark, root))


def year_totals(spark: SparkSession, root: str) -> DataFrame:
    """Repositories and stars per creation year, summed over the cells."""
    return C.year_totals(C.cells(_repos(spark, root), K.REPORT))


def market_share(spark: SparkSession, root: str) -> DataFrame:
    """Each cell's share of its year's repositories and stars, to 2 places."""
    return C.market_share(C.cells(_repos(spark, root), K.REPORT))


def star_share(spark: SparkSession, root: str) -> DataFrame:
    """Each cell's unrounded share of its year's known stars (strict rules)."""
    return C.star_share(C.cells(_repos(spark, root), K.STRICT))


def language_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Languages ranked within each year by repository count, ties sharing a rank."""
    return W.language_ranks(C.cells(_repos(spark, root), K.STRICT))


def growth_rates(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change in repositories and stars from each language's previous observed year."""
    return W.growth_rates(C.cells(_repos(spark, root), K.REPORT))


def share_growth(spark: SparkSession, root: str) -> DataFrame:
    """Relative change in each language's star share from its previous observed year (strict rules)."""
    return W.share_growth(C.cells(_repos(spark, root), K.STRICT))


def language_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per creation year: how concentrated repositories are on few languages."""
    return W.language_concentration(C.cells(_repos(spark, root), K.REPORT))


def star_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Repositories per power-of-ten star bucket in each (language, year) cell."""
    return C.star_histogram(_repos(spark, root))


def owner_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per owner and ingest run: repositories written, their stars, and the change from the previous run."""
    return L.owner_growth(tables.repo_writes(spark, root))


def first_seen_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Per ingest run: repositories written and those new to the log and the snapshot."""
    return L.first_seen_per_run(tables.repo_writes(spark, root), _repos(spark, root))


def language_trend_slope(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares trend of repository count against creation year per language."""
    return W.language_trend_slope(C.cells(_repos(spark, root), K.REPORT))


def top_language(spark: SparkSession, root: str) -> DataFrame:
    """The language with the most stars over all years, then the most repositories."""
    return M.top_language(C.cells(_repos(spark, root), K.REPORT))


def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    """One dashboard row: total repositories, languages, years covered, top language."""
    return M.dashboard_summary(C.cells(_repos(spark, root), K.REPORT))


# Topics ----------------------------------------------------------------------

def topic_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences per (topic, year), keeping frequent ones (default rules)."""
    return P.topic_counts(_repos(spark, root), K.REPORT)


def topic_counts_strict(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences per (topic, year), keeping frequent ones (strict rules)."""
    return P.topic_counts(_repos(spark, root), K.STRICT)


def topic_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change in each topic's occurrences from its previous observed year."""
    return P.topic_growth(_repos(spark, root))


def topic_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each year's repositories that carry each topic."""
    return P.topic_share(_repos(spark, root))


def topic_language_lift(spark: SparkSession, root: str) -> DataFrame:
    """How over-represented each topic is in each language."""
    return P.topic_language_lift(_repos(spark, root))


# Top-k -------------------------------------------------------------------------

def top_repos(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most-starred repositories (default rules)."""
    return T.top_repos(_repos(spark, root), K.REPORT)


def top_repos_strict(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most-starred repositories with a language and year, values as stored."""
    return T.top_repos(_repos(spark, root), K.STRICT)


def top_per_cohort(spark: SparkSession, root: str) -> DataFrame:
    """The 1,000 most-starred repositories of each (language, year) cell, ranked."""
    return T.top_per_cohort(_repos(spark, root))


def owner_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Each profile with up to 100 of its repositories, most-starred first."""
    return T.owner_portfolio(tables.profiles(spark, root), _repos(spark, root))


# Sketches ----------------------------------------------------------------------

def star_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stars per cell."""
    return S.star_quantiles_approx(_repos(spark, root))


def distinct_owners_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct owners per language."""
    return S.distinct_owners_approx(_repos(spark, root))


def distinct_topics_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct topics per creation year."""
    return S.distinct_topics_approx(_repos(spark, root))


def topic_heavy_hitters_approx(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequent topics over all years with their counts."""
    return S.topic_heavy_hitters(_repos(spark, root))


# Views -------------------------------------------------------------------------

def view_lang_trends(spark: SparkSession, root: str) -> DataFrame:
    """Language-trend view: cells ordered by year, then language, with positions."""
    return V.view_lang_trends(_repos(spark, root))


def view_star_averages(spark: SparkSession, root: str) -> DataFrame:
    """Star-average view: ordered by year, then highest mean, with positions."""
    return V.view_star_averages(_repos(spark, root))


def view_growth_rates(spark: SparkSession, root: str) -> DataFrame:
    """Growth view: rows with defined count growth, ordered by year then growth."""
    return V.view_growth_rates(_repos(spark, root))


def view_top_languages(spark: SparkSession, root: str) -> DataFrame:
    """Top-language view: biggest languages first within each year."""
    return V.view_top_languages(_repos(spark, root))


def view_topic_trends(spark: SparkSession, root: str) -> DataFrame:
    """Topic view: frequent topics, most frequent first."""
    return V.view_topic_trends(_repos(spark, root))


def view_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Market-share view: largest star share first within each year."""
    return V.view_market_share(_repos(spark, root))


def view_top_repos(spark: SparkSession, root: str) -> DataFrame:
    """Top-repository view: the 20 most-starred repositories with positions."""
    return V.view_top_repos(_repos(spark, root))


# Write log -------------------------------------------------------------------

def dedupe_writes(spark: SparkSession, root: str) -> DataFrame:
    """The write log without replayed deliveries: one row per write_id."""
    return L.dedupe_writes(tables.repo_writes(spark, root))


def latest_write_per_repo(spark: SparkSession, root: str) -> DataFrame:
    """Per repository: its number of writes and its latest write by event time."""
    return L.latest_write_per_repo(tables.repo_writes(spark, root))


def star_gains(spark: SparkSession, root: str) -> DataFrame:
    """Stars gained by each repository between its first and last observation."""
    return L.star_gains(tables.repo_writes(spark, root))


def stale_writes(spark: SparkSession, root: str) -> DataFrame:
    """Writes that arrived after a newer write to the same repository."""
    return L.stale_writes(tables.repo_writes(spark, root))


def upsert_repos(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the write log into the snapshot and write the merged table to
    a new folder (``out``, or a fresh folder under the checkpoint root)."""
    merged = G.upsert_writes(_repos(spark, root), tables.repo_writes(spark, root))
    target = out or scratch_path(spark, "repos-upserted")
    return write_new_table(merged, target, inputs=[root])


# Landed search pages ---------------------------------------------------------

def scan_search_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per item of every landed page that has an items array."""
    return search.scan_search_pages(tables.search_pages(spark, root))


def normalize_compact(spark: SparkSession, root: str) -> DataFrame:
    """Fetcher items as eleven-field compact records."""
    return I.normalize_compact(tables.search_pages(spark, root))


def normalize_extended(spark: SparkSession, root: str) -> DataFrame:
    """Collector items as sixteen-field extended records."""
    return I.normalize_extended(tables.search_pages(spark, root))


def fetcher_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert the fetcher's landed items into the snapshot; the result is
    written to a new folder and read back."""
    table = I.fetcher_ingest(_repos(spark, root), tables.search_pages(spark, root))
    return write_new_table(table, out or scratch_path(spark, "repos-fetched"), inputs=[root])


def collector_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the extended table from the collector's landed items."""
    table = I.collector_ingest(tables.search_pages(spark, root))
    return write_new_table(table, out or scratch_path(spark, "repos-collected"), inputs=[root])


def filter_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Repositories whose language and creation year form a planned cohort."""
    return I.filter_cohorts(_repos(spark, root), tables.crawl_plan(spark, root))


def ingest_tally(spark: SparkSession, root: str) -> DataFrame:
    """Items written per planned cell, per year and per ingester, zeros included."""
    return I.ingest_tally(tables.search_pages(spark, root), tables.crawl_plan(spark, root))


def crawl_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl: requests, failures, items, last page and completeness."""
    return R.crawl_coverage(tables.search_pages(spark, root), tables.crawl_plan(spark, root))


def page_retries(spark: SparkSession, root: str) -> DataFrame:
    """Requests made more than once, with attempts and final status."""
    return R.page_retries(tables.search_pages(spark, root))


def language_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """How often items carry no language or another language than requested."""
    return R.language_mismatch(tables.search_pages(spark, root))


def consumed_pages(spark: SparkSession, root: str) -> DataFrame:
    """The pages each crawl consumes under the ingesters' paging rule."""
    return R.consumed_pages(tables.search_pages(spark, root), tables.crawl_plan(spark, root))


def plan_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per planned or crawled cell: how many of the ingester's runs requested it."""
    return R.plan_coverage(tables.search_pages(spark, root), tables.crawl_plan(spark, root))


def search_truncation(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl: how many items the page cap hid and how many failures cost."""
    return R.search_truncation(tables.search_pages(spark, root), tables.crawl_plan(spark, root))


# NDJSON exports --------------------------------------------------------------

def scan_repos(spark: SparkSession, root: str) -> DataFrame:
    """Strict typed read of the landed export lines."""
    return ndjson.scan_repos(tables.snapshot_lines(spark, root))


def scan_repos_tolerant(spark: SparkSession, root: str) -> DataFrame:
    """Lenient read of the landed export lines, stars kept as text."""
    return ndjson.scan_repos_tolerant(tables.snapshot_lines(spark, root))


def malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Export lines that cannot become repository rows, with the reason."""
    return ndjson.malformed_lines(tables.snapshot_lines(spark, root))


def snapshot_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the landed export lines into a typed table (written to a new
    folder, with the quarantined lines beside it) and return the table."""
    target = out or scratch_path(spark, "snapshot-load")
    checkpoint_root(spark)
    typed = ndjson.typed_lines(tables.snapshot_lines(spark, root)).checkpoint()  # parsed once for both tables
    writes = [(typed.where("reason is not null").select("file_name", "line_no", "reason"), f"{target}/quarantine"),
              (ndjson.first_per_id(typed), f"{target}/repos")]
    # The two writes are independent jobs; submit them together.
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        written = list(pool.map(lambda w: write_new_table(w[0], w[1], inputs=[root]), writes))
    return written[1]


def snapshot_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the snapshot as NDJSON part files and return what was written,
    read back from the files, as ``(id, line)``."""
    target = out or scratch_path(spark, "snapshot-export")
    ndjson.write_export(_repos(spark, root), target)
    written = spark.read.text(target)
    return written.select(F.get_json_object("value", "$.id").cast("bigint").alias("id"),
                          F.col("value").alias("line"))


# Publishing ------------------------------------------------------------------

def report_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the default-profile datasets; returns their row counts."""
    return publish.publish_reports(_repos(spark, root), out or scratch_path(spark, "published"), K.REPORT)


def report_publish_strict(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the strict-profile datasets; returns their row counts."""
    return publish.publish_reports(_repos(spark, root), out or scratch_path(spark, "published-strict"),
                                   K.STRICT)


def ingest_and_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fetcher ingest into a new table folder, then publish from it."""
    target = out or scratch_path(spark, "ingest-and-publish")
    return publish.ingest_and_publish(_repos(spark, root), tables.search_pages(spark, root),
                                      f"{target}/repos", f"{target}/published", inputs=(root,))


# Repositories over time --------------------------------------------------------

def trending_repos(spark: SparkSession, root: str) -> DataFrame:
    """The 20 repositories that gained the most stars in each month."""
    return H.trending_repos(tables.repo_writes(spark, root))


def monthly_language_stars(spark: SparkSession, root: str) -> DataFrame:
    """Repositories, stars and gained stars per month and language."""
    return H.monthly_language_stars(tables.repo_writes(spark, root))


def cohort_star_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Median stars gained per day, per language and creation year."""
    return H.cohort_star_velocity(tables.repo_writes(spark, root))


def store_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Which ingester holds each repository, and on which facts the two disagree."""
    return H.store_reconciliation(tables.repo_writes(spark, root))


def repo_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every repository's dated versions as a table, which ``history.as_of``
    reads as of any moment, and return it."""
    return write_new_table(H.repo_history(tables.repo_writes(spark, root)), out or scratch_path(spark, "repo-history"), inputs=[root])


def crawl_plan_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Planned cells that runs didn't crawl, and cells crawled outside the plan."""
    return R.crawl_plan_gaps(tables.crawl_log(spark, root), tables.crawl_plan(spark, root))


def state_at_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Each search item beside what the write log knew of its repository when it was fetched."""
    return A.state_at_fetch(tables.search_pages(spark, root), tables.repo_writes(spark, root))


def incremental_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the snapshot in buckets and apply the write log run by run, rewriting only
    what a run touches; returns what each run did."""
    target = out or scratch_path(spark, "incremental-upsert")
    B.create(_repos(spark, root), target)
    return B.apply_runs(tables.repo_writes(spark, root), target)


# What the tables don't say ------------------------------------------------------

def hidden_repositories(spark: SparkSession, root: str) -> DataFrame:
    """How many repositories and stars the search's result cap hid in each full language and year."""
    return hidden.hidden_repositories(tables.search_pages(spark, root), tables.crawl_plan(spark, root))


def renamed_repositories(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of repositories that look like one project listed twice."""
    return similar.renamed_repositories(_repos(spark, root))


def topic_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which topic tags imply another, with confidence and lift."""
    return topic_sets.topic_rules(_repos(spark, root))


def topic_communities(spark: SparkSession, root: str) -> DataFrame:
    """Topic tags grouped into themes by which ones repositories use together."""
    return topic_sets.topic_communities(_repos(spark, root))


def topic_bursts(spark: SparkSession, root: str) -> DataFrame:
    """The creation years in which each topic tag was in fashion."""
    return topic_sets.topic_bursts(_repos(spark, root))


def growth_breaks(spark: SparkSession, root: str) -> DataFrame:
    """The months in which each language's star growth changed its level."""
    return breaks.growth_breaks(tables.repo_writes(spark, root))


def profile_by_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store a summary of each ingest run, and describe each run and all up to it from the
    summaries alone."""
    target = out or scratch_path(spark, "run-profiles")
    run_profiles.add_runs(tables.repo_writes(spark, root), target)
    return run_profiles.profile_by_run(run_profiles.stored(spark, target))


# Streaming -------------------------------------------------------------------

def _stream_paths(spark: SparkSession, purpose: str, sink: str | None, checkpoint: str | None):
    base = scratch_path(spark, purpose)
    return sink or f"{base}/sink", checkpoint or f"{base}/checkpoint"


def daily_writes_stream(spark: SparkSession, root: str, sink: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Stream the write log into per-day counts; pass the same ``sink`` and
    ``checkpoint`` to resume a stopped run."""
    sink, checkpoint = _stream_paths(spark, "daily-writes", sink, checkpoint)
    log = SW.read_write_log(spark, root, "repo_writes.parquet")
    return SW.run_daily_writes(log, sink, checkpoint)


def write_tally_stream(spark: SparkSession, root: str, sink: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Stream the write log into running write and star tallies per ingester, language and year."""
    sink, checkpoint = _stream_paths(spark, "write-tally", sink, checkpoint)
    log = SW.read_write_log(spark, root, "repo_writes.parquet")
    return SW.run_write_tally(log, sink, checkpoint)


def upsert_stream(spark: SparkSession, root: str, sink: str | None = None,
                  checkpoint: str | None = None) -> DataFrame:
    """Stream the write log into the repository table, latest write by event time winning."""
    sink, checkpoint = _stream_paths(spark, "upsert-stream", sink, checkpoint)
    log = SW.read_write_log(spark, root, "repo_writes.parquet")
    return SW.run_upsert(log, _repos(spark, root), sink, checkpoint)


def pages_stream_ingest(spark: SparkSession, root: str, sink: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Stream landed fetcher pages into the compact repository table."""
    sink, checkpoint = _stream_paths(spark, "pages-stream", sink, checkpoint)
    pages = SP.read_pages(spark, root, "search_pages.parquet")
    return SP.run_pages_ingest(pages, _repos(spark, root), sink, checkpoint)


def star_alerts_stream(spark: SparkSession, root: str, sink: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Stream the write log into alerts on repositories that gain 100 stars within a week."""
    sink, checkpoint = _stream_paths(spark, "star-alerts", sink, checkpoint)
    log = SW.read_write_log(spark, root, "repo_writes.parquet")
    return SA.run_star_alerts(log, sink, checkpoint)


# Inference -------------------------------------------------------------------

def language_inference(spark: SparkSession, root: str) -> DataFrame:
    """Predict the missing languages of the snapshot's repositories."""
    return N.language_inference(_repos(spark, root))


def language_inference_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated accuracy of the language classifier over every
    labeled repository, beside the majority baseline."""
    return N.cross_validated_accuracy(_repos(spark, root))
