"""Publishing the seven analyses as dashboard datasets.

The seven analyses need three passes over the repository table: the per-cell
aggregate (materialised once with a reliable checkpoint and shared by five
analyses), the topic occurrences, and the top-k.  Each dataset is written
as newline-delimited JSON, and its row count is taken from an
``Observation`` metric collected while it is written, so nothing is counted
in a second pass.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starlens.operators import cells as C
from starlens.operators import topics as P
from starlens.operators import topk as T
from starlens.operators import trends as W
from starlens.operators.cleaning import REPORT, STRICT, check_profile
from starlens.operators.ingest import fetcher_ingest
from starlens.session import checkpoint_root
from starlens.sources.results import write_result
from starlens.sources.store import write_new_table

DATASETS = ("lang_year_counts", "topic_counts", "star_averages", "top_languages",
            "growth_rates", "top_repos", "market_share")


def analyses(repos: DataFrame, profile: str = REPORT) -> dict[str, DataFrame]:
    """The seven datasets of a profile, keyed by dataset name."""
    check_profile(profile)
    checkpoint_root(repos.sparkSession)
    stats = C.cell_stats(repos).checkpoint(eager=True)
    if profile == REPORT:
        report = C.report_cells(stats)
        return {
            "lang_year_counts": report,
            "topic_counts": P.topic_counts(repos, REPORT),
            "star_averages": C.star_averages_from_stats(stats),
            "top_languages": C.top_languages_from_stats(stats),
            "growth_rates": W.growth_rates(report),
            "top_repos": T.top_repos(repos, REPORT),
            "market_share": C.market_share(report),
        }
    strict = C.strict_cells(stats)
    return {
        "lang_year_counts": strict,
        "topic_counts": P.topic_counts(repos, STRICT),
        "star_averages": C.star_means_from_stats(stats),
        "top_languages": W.language_ranks(strict),
        "growth_rates": W.share_growth(strict),
        "top_repos": T.top_repos(repos, STRICT),
        "market_share": C.star_share(strict),
    }


def publish_reports(repos: DataFrame, root: str, profile: str = REPORT) -> DataFrame:
    """Write the seven datasets under ``root`` (each replacing any earlier
    one) and return ``(dataset, row_count)``."""
    spark = repos.sparkSession

    def publish_one(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        seen = Observation(f"published_{name}")
        write_result(df.observe(seen, F.count(F.lit(1)).alias("rows")), root, name)
        return name, int(seen.get["rows"])

    # The seven writes are independent jobs; submitting them together lets
    # the scheduler overlap their stages instead of running them in turn.
    with ThreadPoolExecutor(max_workers=len(DATASETS)) as pool:
        counts = list(pool.map(publish_one, analyses(repos, profile).items()))
    return spark.createDataFrame(counts, "dataset string, row_count bigint")


def ingest_and_publish(table: DataFrame, pages: DataFrame, table_out: str, root: str,
                       inputs: tuple[str, ...] = ()) -> DataFrame:
    """Upsert the fetcher's pages into the table, write the updated table to
    ``table_out`` (a new folder), then publish the default analyses of the
    updated table under ``root``."""
    updated = write_new_table(fetcher_ingest(table, pages), table_out, inputs=inputs)
    return publish_reports(updated, root, REPORT)


def _count_sql(sqls: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS dataset, (SELECT count(*) FROM ({sql}) q) AS row_count"
        for name, sql in sqls.items())


_REPORT_SQL = {
    "lang_year_counts": C.REPORT_CELLS_SQL,
    "topic_counts": P.TOPIC_COUNTS_SQL,
    "star_averages": C.STAR_AVERAGES_SQL,
    "top_languages": C.TOP_LANGUAGES_SQL,
    "growth_rates": W.GROWTH_RATES_SQL,
    "top_repos": T.TOP_REPOS_SQL,
    "market_share": C.MARKET_SHARE_SQL,
}

_STRICT_SQL = {
    "lang_year_counts": C.STRICT_CELLS_SQL,
    "topic_counts": P.TOPIC_COUNTS_STRICT_SQL,
    "star_averages": C.STAR_MEANS_SQL,
    "top_languages": W.LANGUAGE_RANKS_SQL,
    "growth_rates": W.SHARE_GROWTH_SQL,
    "top_repos": T.TOP_REPOS_STRICT_SQL,
    "market_share": C.STAR_SHARE_SQL,
}

# Reference SQL (DuckDB): the row counts of the published datasets.
REPORT_PUBLISH_SQL = _count_sql(_REPORT_SQL)
REPORT_PUBLISH_STRICT_SQL = _count_sql(_STRICT_SQL)


def _ingest_and_publish_sql() -> str:
    from starlens.operators.ingest import FETCHER_INGEST_SQL
    over_updated = {k: v.replace("repo_snapshot", "updated") for k, v in _REPORT_SQL.items()}
    return f"WITH updated AS ({FETCHER_INGEST_SQL})\n" + _count_sql(over_updated)


INGEST_AND_PUBLISH_SQL = _ingest_and_publish_sql()
