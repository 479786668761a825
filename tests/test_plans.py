"""Physical plan checks: no Python in the hot path, filters and column
pruning reach the scan, and shares read the table once."""

from __future__ import annotations

import pytest

from starlens.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_JOBS = [jobs.star_averages, jobs.market_share, jobs.growth_rates, jobs.share_growth,
              jobs.topic_counts, jobs.topic_share, jobs.top_repos, jobs.top_per_cohort,
              jobs.owner_portfolio, jobs.latest_write_per_repo, jobs.stale_writes,
              jobs.normalize_compact, jobs.crawl_coverage, jobs.consumed_pages, jobs.scan_repos,
              jobs.snapshot_load, jobs.language_trend_slope, jobs.dashboard_summary]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_plan(spark, sf01, job):
    plan = plan_of(job(spark, sf01))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [jobs.market_share, jobs.star_share, jobs.share_growth],
                         ids=["market_share", "star_share", "share_growth"])
def test_shares_read_table_once(spark, sf01, job):
    assert plan_of(job(spark, sf01)).count("FileScan parquet") == 1


def test_filters_and_pruning_reach_scan(spark, sf01):
    plan = plan_of(jobs.lang_year_counts_strict(spark, sf01))
    assert "PushedFilters: [IsNotNull(language), IsNotNull(created_year)]" in plan
    assert "ReadSchema: struct<id:bigint,language:string,created_year:int,stars:bigint>" in plan


def test_top_repos_is_a_bounded_top_k(spark, sf01):
    assert "TakeOrderedAndProject" in plan_of(jobs.top_repos(spark, sf01))


def test_per_group_top_n_limits_before_each_shuffle(spark, sf01):
    plan = plan_of(jobs.top_per_cohort(spark, sf01))
    assert plan.count("WindowGroupLimit") >= 4
    assert "Partial" in plan


def test_topic_share_shuffles_counts_only(spark, sf01):
    plan = plan_of(jobs.topic_share(spark, sf01))
    assert "hashpartitioning(topic" in plan and "id#" not in plan.split("hashpartitioning(topic", 2)[-1][:80]
