"""A ten-repository fixture with answers worked out by hand.

It covers every difference between the two profiles: a null language, a
null year, a null star count, empty and repeated tags, a zero-star cell and
a language with a year gap.
"""

from __future__ import annotations

import pytest

from starlens.operators import cells as C
from starlens.operators import summary as M
from starlens.operators import topics as P
from starlens.operators import topk as T
from starlens.operators import trends as W
from starlens.operators.cleaning import REPORT, STRICT
from starlens.schemas import COMPACT_REPO

ROWS = [
    (1, "a/one", "Alpha", 2020, ["ml", "ml", "web"], 10, 1),
    (2, "a/two", "Alpha", 2020, ["ml", ""], 15, 2),
    (3, "b/three", "Beta", 2020, ["ml", None], 75, None),
    (4, "b/four", "Beta", 2020, [], None, 0),
    (5, "c/five", "Gamma", 2020, None, 0, 0),
    (6, "a/six", "Alpha", 2021, ["web"], 50, 5),
    (7, "c/seven", "Gamma", 2021, ["web"], 150, 3),
    (8, "b/eight", "Beta", 2022, ["ml"], 300, 9),
    (9, "d/nine", None, 2020, ["ml"], 900, 7),
    (10, "d/ten", "Alpha", None, [], 500, 4),
]


@pytest.fixture(scope="module")
def repos(spark):
    data = [(i, n, lang, y, tags, s, f, None, None, None, None) for i, n, lang, y, tags, s, f in ROWS]
    return spark.createDataFrame(data, COMPACT_REPO)


def by_cell(df, *cols):
    return {(r["language"], r["year"]): tuple(r[c] for c in cols) for r in df.collect()}


def test_cell_counts(repos):
    assert by_cell(C.lang_year_counts(repos, REPORT), "repo_count", "stars_sum") == {
        ("Alpha", 2020): (2, 25), ("Beta", 2020): (2, 75), ("Gamma", 2020): (1, 0),
        ("Alpha", 2021): (1, 50), ("Gamma", 2021): (1, 150), ("Beta", 2022): (1, 300)}
    strict = by_cell(C.lang_year_counts(repos, STRICT), "repo_count", "stars_sum")
    assert strict[("Beta", 2020)] == (2, 75)


def test_means_by_profile(repos):
    assert by_cell(C.star_averages(repos), "avg_stars")[("Beta", 2020)] == (37.5,)
    assert by_cell(C.star_means(repos), "avg_stars")[("Beta", 2020)] == (75.0,)
    tl = by_cell(C.top_languages(repos), "avg_stars")
    assert tl[("Alpha", 2020)] == (12.0,)  # 12.5 rounds half to even
    assert tl[("Beta", 2020)] == (38.0,)   # 37.5 rounds half to even


def test_ranks_leave_gaps(repos):
    ranks = by_cell(W.language_ranks(C.cells(repos, STRICT)), "rank")
    assert ranks[("Alpha", 2020)] == (1,) and ranks[("Beta", 2020)] == (1,)
    assert ranks[("Gamma", 2020)] == (3,)


def test_market_share(repos):
    share = by_cell(C.market_share(C.cells(repos)), "share_pct", "share_pct_stars")
    assert share[("Alpha", 2020)] == (40.0, 25.0)
    assert share[("Gamma", 2020)] == (20.0, 0.0)
    assert share[("Beta", 2022)] == (100.0, 100.0)


def test_growth_rates(repos):
    g = by_cell(W.growth_rates(C.cells(repos)), "growth_pct", "growth_stars_pct")
    assert g[("Alpha", 2020)] == (None, None)
    assert g[("Alpha", 2021)] == (-50.0, 100.0)
    assert g[("Gamma", 2021)] == (0.0, None)   # previous stars are 0
    assert g[("Beta", 2022)] == (-50.0, 300.0)


def test_share_growth(repos):
    g = by_cell(W.share_growth(C.cells(repos, STRICT)), "growth_stars_pct")
    assert g == {("Alpha", 2021): (0.0,), ("Beta", 2022): (33.33,)}


def test_topic_counts_by_profile(repos):
    assert [tuple(r) for r in P.topic_counts(repos, REPORT).collect()] == [("ml", 2020, 5)]
    assert P.topic_counts(repos, STRICT).count() == 0


def test_top_repos_by_profile(repos):
    report = [(r["name"], r["year"]) for r in T.top_repos(repos, REPORT, 3).collect()]
    assert report == [("d/nine", 2020), ("d/ten", 0), ("b/eight", 2022)]
    strict = [(r["name"], r["forks"]) for r in T.top_repos(repos, STRICT, 3).collect()]
    assert strict == [("b/eight", 9), ("c/seven", 3), ("b/three", None)]


def test_summary(repos, spark):
    row = M.dashboard_summary(C.cells(repos)).collect()[0]
    assert tuple(row) == ("8", 3, "2020 – 2022", "Beta")
    empty = M.dashboard_summary(C.cells(repos.limit(0))).collect()[0]
    assert tuple(empty) == ("0", 0, "N/A", "N/A")


def test_top_language_prefers_more_repositories(spark):
    cells = spark.createDataFrame([("X", 2020, 1, 10), ("Y", 2020, 3, 10), ("", 2020, 9, 99)],
                                  "language string, year int, repo_count bigint, stars_sum bigint")
    assert M.top_language(cells).collect()[0][0] == "Y"


def test_profile_samples_languages_by_code_point(spark):
    # Made-up languages differing only in case and punctuation.
    names = ["b", "B", "a", "C#", "C", "C++", "Go", "go", "Rust", "Zig", "Élan", "D", "x"]
    data = [(i, f"o/r{i}", lang, 2020 + (i % 3), [], i, 0, None, None, None, None)
            for i, lang in enumerate(names)] + [(99, "o/none", None, None, None, None, None, None, None, None, None)]
    row = M.dataset_profile(spark.createDataFrame(data, COMPACT_REPO)).collect()[0]
    assert row["row_count"] == len(names) + 1
    assert row["years"] == [2020, 2021, 2022]
    assert row["languages"] == sorted(names, key=lambda s: [ord(ch) for ch in s])[:10]
    assert row["columns"][:3] == ["id", "name", "language"]
    empty = M.dataset_profile(spark.createDataFrame([], COMPACT_REPO)).collect()[0]
    assert (empty["row_count"], empty["years"], empty["languages"]) == (0, [], [])


def test_top_repos_ties_put_null_names_last(spark):
    # Made-up repositories that tie on stars.
    data = [(3, None, "X", 2020, [], 50, 1, None, None, None, None),
            (2, "b/z", "X", 2020, [], 50, 1, None, None, None, None),
            (1, "a/z", "X", 2020, [], 50, 1, None, None, None, None),
            (4, None, "X", 2020, [], 50, 1, None, None, None, None),
            (5, "c/c", "X", 2020, [], None, 1, None, None, None, None)]
    repos = spark.createDataFrame(data, COMPACT_REPO)
    got = [(r["name"], r["stars"]) for r in T.top_repos(repos, REPORT, 5).collect()]
    assert got == [("a/z", 50), ("b/z", 50), (None, 50), (None, 50), ("c/c", 0)]
    strict = [r["name"] for r in T.top_repos(repos, STRICT, 5).collect()]
    assert strict == ["a/z", "b/z", None, None, "c/c"]
