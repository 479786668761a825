"""Crawl diagnostics on hand-built crawls with retries, gaps and caps."""

from __future__ import annotations

import datetime
import json

from starlens.operators.crawl import consumed_pages, crawl_coverage, page_retries
from starlens.schemas import SEARCH_PAGE

T0 = datetime.datetime(2026, 1, 1)


def body(n):
    """A made-up search response body holding ``n`` items."""
    return json.dumps({"total_count": 999, "items": [{"id": k} for k in range(n)]})


def pages_df(spark, rows):
    data = [(pid, run, "fetcher", lang, 2020, page, T0 + datetime.timedelta(minutes=pid), status, b)
            for pid, run, lang, page, status, b in rows]
    return spark.createDataFrame(data, SEARCH_PAGE)


def plan_df(spark):
    return spark.createDataFrame([(1, "fetcher", lang, 2020, 3, 2) for lang in ("A", "B", "C", "D")],
                                 "plan_id bigint, ingester string, query_language string, query_year int, "
                                 "max_pages int, per_page int")


def test_coverage_and_consumption(spark):
    # Made-up crawls, including a rate-limit error and a failed request.
    rows = [
        # A: pages 1-2 full, page 2 retried after a 403, page 3 short: complete.
        (1, 1, "A", 1, 200, body(2)), (2, 1, "A", 2, 403, '{"message": "rate"}'),
        (3, 1, "A", 2, 200, body(2)), (4, 1, "A", 3, 200, body(1)),
        # B: page 2 never retried after a 500, page 3 full: a gap, incomplete.
        (5, 1, "B", 1, 200, body(2)), (6, 1, "B", 2, 500, None), (7, 1, "B", 3, 200, body(2)),
        # C: page 1 full, page 2 empty: complete at page 1.
        (8, 1, "C", 1, 200, body(2)), (9, 1, "C", 2, 200, body(0)),
        # D: page 1 full and nothing after it: not known to be complete.
        (10, 1, "D", 1, 200, body(2)),
    ]
    pages, plan = pages_df(spark, rows), plan_df(spark)
    cov = {r["query_language"]: r for r in crawl_coverage(pages, plan).collect()}
    assert (cov["A"]["requests"], cov["A"]["failed"], cov["A"]["items"], cov["A"]["last_page"]) == (4, 1, 5, 3)
    assert [cov[k]["complete"] for k in "ABCD"] == [True, False, True, False]
    assert cov["B"]["last_page"] == 3
    used = sorted((r["query_language"], r["page"], r["page_id"]) for r in consumed_pages(pages, plan).collect())
    assert used == [("A", 1, 1), ("A", 2, 3), ("A", 3, 4), ("B", 1, 5), ("C", 1, 8), ("D", 1, 10)]
    retries = page_retries(pages).collect()
    assert [(r["query_language"], r["page"], r["attempts"], r["final_status"]) for r in retries] == [("A", 2, 2, 200)]
