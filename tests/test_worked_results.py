"""Analyses of a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime
import json

import pytest

from starlens.operators import cells, history, topics, trends, writelog
from starlens.schemas import COMPACT_REPO, LANG_YEAR_COUNTS, REPO_WRITE


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def made(spark, schema, *records):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in records], schema)


@pytest.fixture(scope="module")
def repos(spark):
    values = [("Go", 2020, ["cli", "cli", "web"], 0), ("Go", 2020, ["cli"], 5), ("Go", 2021, ["cli"], 999),
              ("Rust", 2021, ["cli", ""], 1000), ("Rust", 2021, None, None), (None, 2021, ["web"], 7),
              ("Go", 2022, ["web"], 10), ("Go", 2022, None, 99)]
    return made(spark, COMPACT_REPO, *(dict(id=i, language=l, created_year=y, topics=t, stars=s)
                                       for i, (l, y, t, s) in enumerate(values)))


def test_topic_growth_counts_every_occurrence(repos):
    assert rows(topics.topic_growth(repos).select("topic", "year", "count", "prev_count", "growth_pct")) == {
        ("cli", 2020, 3, None, None), ("cli", 2021, 2, 3, -33.33),
        ("web", 2020, 1, None, None), ("web", 2021, 1, 1, 0.0), ("web", 2022, 1, 1, 0.0)}


def test_topic_share_counts_a_repository_once(repos):
    assert rows(topics.topic_share(repos)) == {
        ("cli", 2020, 2, 2, 100.0), ("web", 2020, 1, 2, 50.0), ("cli", 2021, 2, 4, 50.0),
        ("web", 2021, 1, 4, 25.0), ("web", 2022, 1, 2, 50.0)}


def test_star_histogram_splits_at_powers_of_ten(repos):
    assert rows(cells.star_histogram(repos)) == {
        ("Go", 2020, 0, 1, 0), ("Go", 2020, 1, 1, 5), ("Go", 2021, 3, 1, 999), ("Rust", 2021, 4, 1, 1000), ("Go", 2022, 2, 2, 109)}


def test_trend_line_and_concentration(spark):
    report = spark.createDataFrame([("A", 2020, 1, 0), ("A", 2021, 3, 0), ("A", 2022, 5, 0), ("B", 2020, 2, 0), ("C", 2020, 1, 0)],
                                   LANG_YEAR_COUNTS)
    assert rows(trends.language_trend_slope(report)) == {("A", 3, 2.0, -4039.0), ("B", 1, None, None), ("C", 1, None, None)}
    assert rows(trends.language_concentration(report)) == {(2020, 3, 4, 0.375, 1), (2021, 1, 3, 1.0, 1), (2022, 1, 5, 1.0, 1)}


def test_write_log_with_a_copy_and_a_late_write(spark):
    day = lambda d: datetime.datetime(2026, 1, d)
    log = [dict(write_id=1, run_id=1, ingester="fetcher", written_at=day(1), id=10, stars=5),
           dict(write_id=2, run_id=1, ingester="collector", written_at=day(3), id=10, stars=9),
           dict(write_id=2, run_id=1, ingester="collector", written_at=day(3), id=10, stars=9),
           dict(write_id=3, run_id=2, ingester="fetcher", written_at=day(2), id=10, stars=7),
           dict(write_id=4, run_id=2, ingester="fetcher", written_at=day(4), id=11)]
    writes = made(spark, REPO_WRITE, *log)
    assert rows(writelog.latest_write_per_repo(writes)) == {(10, 3, 2, "collector", day(3)), (11, 1, 4, "fetcher", day(4))}
    assert rows(writelog.star_gains(writes)) == {(10, 3, day(1), 5, day(3), 9, 4)}
    assert rows(writelog.first_seen_per_run(writes)) == {(1, "fetcher", 1, 1), (1, "collector", 1, 1), (2, "fetcher", 2, 1)}
    known = spark.createDataFrame([(11,)], "id bigint")
    assert (2, "fetcher", 2, 0) in rows(writelog.first_seen_per_run(writes, known))


def test_repositories_over_time(spark):
    at = lambda month, day: datetime.datetime(2026, month, day)
    write = lambda number, run, when, repo, stars, language="Go", **more: dict(
        write_id=number, run_id=run, ingester="fetcher", written_at=when, id=repo, name=f"o/{repo}", language=language, created_year=2020, stars=stars, **more)
    writes = made(spark, REPO_WRITE, write(1, 1, at(1, 1), 10, 5), write(2, 2, at(3, 1), 10, 64, "Rust"), write(3, 2, at(1, 11), 10, 15),
                  write(3, 2, at(1, 11), 10, 15), write(4, 2, at(2, 1), 11, 7), write(5, 3, at(2, 3), 11, 7),
                  dict(write_id=6, run_id=3, ingester="collector", written_at=at(2, 4), id=11, full_name="o/11", language="go", year=2020, stars=3))
    day = datetime.date
    assert rows(history.trending_repos(writes)) == {
        (day(2026, 1, 1), 1, 10, "o/10", "Go", 15, 10), (day(2026, 3, 1), 1, 10, "o/10", "Rust", 64, 49)}
    assert rows(history.monthly_language_stars(writes)) == {
        (day(2026, 1, 1), "Go", 1, 15, 0), (day(2026, 2, 1), "Go", 1, 15, 0), (day(2026, 2, 1), "go", 1, 3, 0),
        (day(2026, 3, 1), "go", 1, 3, 0), (day(2026, 3, 1), "Rust", 1, 64, 49)}
    assert rows(history.cohort_star_velocity(writes)) == {("Rust", 2020, 1, 1.0), ("go", 2020, 1, -4 / 3)}
    found = {r.id: (r.held_by, r.differs, r.fetcher_stars, r.collector_stars) for r in history.store_reconciliation(writes).collect()}
    assert found == {10: ("fetcher", [], 64, None), 11: ("both", ["language"], 7, 3)}

    versions = history.repo_history(writes)
    assert rows(versions.select("id", "valid_from", "valid_to", "stars")) == {
        (10, at(1, 1), at(1, 11), 5), (10, at(1, 11), at(3, 1), 15), (10, at(3, 1), None, 64),
        (11, at(2, 1), at(2, 4), 7), (11, at(2, 4), None, 3)}
    known = lambda moment: rows(history.as_of(versions, moment).select("id", "stars"))
    assert known(datetime.datetime(2025, 12, 31)) == set()
    assert known(at(1, 11)) == {(10, 15)} and known(at(2, 3)) == {(10, 15), (11, 7)} and known(at(4, 1)) == {(10, 64), (11, 3)}


def test_medians_of_many_and_equal_velocities(spark):
    """Of even and odd numbers of repositories, half of them standing still."""
    at = lambda d: datetime.datetime(2026, 1, d)
    gains = {"A": [0] * 500 + list(range(1, 501)), "B": list(range(1001)), "C": [1, 4], "D": [3, 1, 2, 9]}
    values = [(language, i, g) for language, all_ in gains.items() for i, g in enumerate(all_)]
    writes = made(spark, REPO_WRITE, *(dict(write_id=2 * k + run, run_id=run, ingester="fetcher", written_at=at(1 + run), id=k, language=language,
                                            created_year=2020, stars=run * g) for k, (language, _, g) in enumerate(values) for run in (0, 1)))
    assert rows(history.cohort_star_velocity(writes)) == {("A", 2020, 1000, 0.5), ("B", 2020, 1001, 500.0), ("C", 2020, 2, 2.5), ("D", 2020, 4, 2.5)}
