"""Small hand-built inputs for the readers, normalisers, writer and merge."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from starlens.functions.numeric import number_or_zero, round_scaled
from starlens.operators.merge import upsert_writes
from starlens.schemas import COMPACT_REPO, LANG_YEAR_COUNTS, REPO_WRITE, SEARCH_PAGE
from starlens.sources import ndjson
from starlens.sources.results import scan_result, write_result


def lines_df(spark, lines):
    """Export lines made up for the test, some deliberately broken."""
    return spark.createDataFrame([("f.json", i + 1, l) for i, l in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")


def page(spark, body, ingester="fetcher", lang="Go", year=2025, status=200, page_id=1):
    """One landed search response made up for the test."""
    import datetime
    at = datetime.datetime(2026, 1, 2, 3, 4, 5, 678901)
    return spark.createDataFrame([(page_id, 1, ingester, lang, year, 1, at, status, body)], SEARCH_PAGE)


def test_tolerant_scan_skips_blank_and_bad_lines(spark):
    rows = ndjson.scan_repos_tolerant(lines_df(spark, ["", "{bad", '{"id": 1, "topics": "x", "stars": "7"}',
                                                       "[]", "null"])).collect()
    assert len(rows) == 1
    assert rows[0]["topics"] is None and rows[0]["stars"] == "7"


def test_strict_scan_types_fields_exactly(spark):
    rows = ndjson.scan_repos(lines_df(spark, ['{"id": 1, "stars": "12", "created_year": 2020, "name": 5}',
                                              "{cut", "   "])).collect()
    assert len(rows) == 2
    assert (rows[0]["id"], rows[0]["stars"], rows[0]["created_year"], rows[0]["name"]) == (1, None, 2020, None)
    assert all(v is None for v in rows[1])


def test_loader_is_lenient_and_first_line_wins(spark):
    lines = ['{"id": 5, "stars": "12", "forks": 2.7, "created_year": "2020", "topics": ["a", 3, null]}',
             '{"id": 5, "stars": 99}', '{"id": "6"}', '{"stars": 1}']
    rows = ndjson.snapshot_load(lines_df(spark, lines)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["id"], r["stars"], r["forks"], r["created_year"], r["topics"]) == (5, 12, 2, 2020, ["a", "3", None])


def test_quarantine_reasons(spark):
    reasons = ndjson.malformed_lines(lines_df(spark, [" \t", "{x", "[1]", '{"id": null}', '{"id": 1}']))
    assert [r["reason"] for r in reasons.orderBy("line_no").collect()] == ["blank", "unparsable", "not_object", "no_id"]


def test_stars_text_coercion(spark):
    df = spark.createDataFrame([("7",), ("abc",), (None,), ("12.7",)], "s string")
    assert [r[0] for r in df.select(number_or_zero(F.col("s"))).collect()] == [7, 0, 0, 12]


def test_rounding_examples(spark):
    df = spark.createDataFrame([(1367445 / 1000, 28761 / 2)], "a double, b double")
    row = df.select(round_scaled(F.col("a"), 2), round_scaled(F.col("b"), 0)).collect()[0]
    assert tuple(row) == (1367.44, 14380.0)


def test_upsert_keeps_unset_fields_and_null_overwrites(spark):
    import datetime
    target = spark.createDataFrame([(1, None, None, None, None, 5, None, "x", None, None, 9)], COMPACT_REPO)
    t = datetime.datetime(2026, 1, 1)

    def write(wid, stars, desc):
        row = {f.name: None for f in REPO_WRITE.fields}
        row.update(write_id=wid, run_id=1, ingester="collector", written_at=t + datetime.timedelta(wid),
                   id=1, stars=stars, description=desc)
        return tuple(row[f.name] for f in REPO_WRITE.fields)

    writes = spark.createDataFrame([write(2, 7, None), write(1, 6, "y")], REPO_WRITE)
    out = upsert_writes(target, writes).collect()[0]
    assert (out["id"], out["stars"], out["description"], out["size"]) == (1, 7, None, 9)
    again = upsert_writes(upsert_writes(target, writes), writes).collect()[0]
    assert again == out


def test_result_writer_keeps_null_keys(spark, tmp_dir):
    df = spark.createDataFrame([("a", float("nan"), None), ("b", float("inf"), 1.5)], "k string, x double, y double")
    path = write_result(df, tmp_dir, "d")
    lines = [json.loads(r[0]) for r in spark.read.text(path).collect()]
    assert sorted(lines, key=lambda o: o["k"]) == [{"k": "a", "x": None, "y": None}, {"k": "b", "x": None, "y": 1.5}]
    write_result(df.limit(0), tmp_dir, "d")
    assert spark.read.text(path).count() == 0


def test_result_reader_prefers_part_files(spark, tmp_dir):
    # A made-up dataset folder with a blank and a broken line in its part file.
    folder = os.path.join(tmp_dir, "lang_year_counts")
    os.makedirs(folder)
    row = {"language": "X", "year": 2020, "repo_count": 1, "stars_sum": 2}
    with open(os.path.join(folder, "part-0.json"), "w") as f:
        f.write(json.dumps(row) + "\n\n{bad\n")
    with open(os.path.join(folder, "other.json"), "w") as f:
        f.write(json.dumps({**row, "language": "Y"}) + "\n")
    got = [r["language"] for r in scan_result(spark, tmp_dir, "lang_year_counts", LANG_YEAR_COUNTS).collect()]
    assert got == ["X"]
    alone = os.path.join(tmp_dir, "only_other")
    os.makedirs(alone)
    with open(os.path.join(alone, "other.json"), "w") as f:
        f.write(json.dumps(row) + "\n")
    assert scan_result(spark, tmp_dir, "only_other", LANG_YEAR_COUNTS).count() == 1
    assert scan_result(spark, tmp_dir, "missing", LANG_YEAR_COUNTS).count() == 0


def test_report_cleaner_coerces_text_stars(spark):
    from starlens.operators.cleaning import clean_report
    lines = lines_df(spark, ['{"id": 1, "stars": "7"}', '{"id": 2, "stars": "n/a"}', '{"id": 3, "stars": 2.5}',
                             '{"id": 4}'])
    got = {r["id"]: r["stars"] for r in clean_report(ndjson.scan_repos_tolerant(lines)).collect()}
    assert got == {1: 7, 2: 0, 3: 2, 4: 0}


def test_views_order_published_datasets(spark, tmp_dir):
    from starlens.plans.views import order_market_share
    share = spark.createDataFrame([("a", 2020, None, 10.0), ("b", 2020, 5.0, None), ("c", 2019, 1.0, 1.0)],
                                  "language string, year int, share_pct_stars double, share_pct double")
    got = [(r["position"], r["language"]) for r in order_market_share(share).collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_tolerant_scan_keeps_numbers_as_written(spark):
    # Made-up lines spelling the same kinds of numbers in different ways.
    lines = lines_df(spark, ['{"id": 1, "stars": 12.50}', '{"id": 2, "stars": 1e3}', '{"id": 3, "stars": 7}',
                             '{"id": 4, "x": {"stars": 9.0}, "stars": 2.0}', '{"id": 5, "stars": "8"}',
                             '{"id": 6, "stars": true}'])
    got = {r["id"]: r["stars"] for r in ndjson.scan_repos_tolerant(lines).collect()}
    assert got == {1: "12.50", 2: "1e3", 3: "7", 4: "2.0", 5: "8", 6: "true"}


def test_portfolio_for_chosen_owners(spark, sf01):
    from starlens.operators.topk import owner_portfolio
    from starlens.sources import tables
    profiles, repos = tables.profiles(spark, sf01), tables.repo_snapshot(spark, sf01)
    login = profiles.orderBy("login").first()["login"]
    rows = owner_portfolio(profiles, repos, limit=3, owners=[login, "no-such-owner"]).collect()
    assert [r["login"] for r in rows] == [login]
    assert len(rows[0]["repos"]) <= 3
