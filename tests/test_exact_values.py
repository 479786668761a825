"""Hand-worked cases of JSON reading, UTC text and repeated upserts.  All rows are
made up."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from starlens.functions import json as J
from starlens.operators.merge import upsert_writes
from starlens.operators.topics import topic_language_lift
from starlens.operators.writelog import owner_growth
from starlens.schemas import COMPACT_REPO, REPO_WRITE
from starlens.sources.ndjson import _stars_as_written


@pytest.mark.parametrize("text, expected", [
    ('{"id":1}', '{"id":1}'), (' {"id":1} ', '{"id":1}'), ('{"id":1,"id":2}', '{"id":2}'), ("7", "7"), ('"a,b"', '"a,b"'),
    ('{"id":1} junk', None), ('{"id":1}{"id":2}', None), ('{"id":1}]', None), ('{"id":1},{"id":2}', None), ("", None), (None, None)])
def test_parse_takes_exactly_one_value(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(F.to_json(J.parse(F.col("t")))).first()[0] == expected


@pytest.mark.parametrize("number, expected", [("2.9999999999", 2), ("-2.9999999999", -2), ("-0.5", 0), ("3e2", 300), ("7", 7), ('"8"', 8), ("true", None)])
def test_fractions_are_cut_toward_zero(spark, number, expected):
    df = spark.createDataFrame([(f'{{"n":{number}}}',)], "t string").select(J.parse(F.col("t")).alias("v"))
    assert df.select(J.lenient_long(F.col("v"), "n")).first()[0] == expected


@pytest.mark.parametrize("line, expected", [
    ('{"stars":2.0,"x":{"stars":2.00}}', "2.0"), ('{"x":{"stars":2.00},"s":"\\"stars\\":2.000","stars":2.0}', "2.0"), ('{"stars":5}', "5")])
def test_stars_are_spelled_as_at_the_top_level(spark, line, expected):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(_stars_as_written(F.col("line"), J.parse(F.col("line")))).first()[0] == expected


def write(**fields):
    day = datetime.datetime(2026, 1, fields.pop("day"))
    row = {f.name: None for f in REPO_WRITE.fields} | {"run_id": 1, "written_at": day} | fields
    return tuple(row[f.name] for f in REPO_WRITE.fields)


def test_later_upserts_keep_what_they_do_not_set(spark):
    log = lambda *rows: spark.createDataFrame(list(rows), REPO_WRITE)
    table = spark.createDataFrame([], COMPACT_REPO)
    table = upsert_writes(table, log(write(write_id=1, day=1, id=5, ingester="collector", full_name="o/r", owner="o", html_url="h", stars=1)))
    table = upsert_writes(table, log(write(write_id=2, day=2, id=5, ingester="fetcher", name="o/r", created_year=2020, stars=3)))
    table = upsert_writes(table, log())
    row = table.first()
    assert (row.full_name, row.owner, row.html_url, row.created_year, row.stars) == ("o/r", "o", "h", 2020, 3)
    table = upsert_writes(table, log(write(write_id=3, day=3, id=5, ingester="collector", full_name="o/r", owner=None, html_url="h2")))
    row = table.first()
    assert (row.owner, row.html_url, row.created_year, row.stars) == (None, "h2", 2020, None)


def test_owner_growth_counts_writes_without_stars(spark):
    rows = [write(write_id=1, day=1, id=1, ingester="fetcher", name="o/a", stars=4), write(write_id=2, day=2, id=1, ingester="fetcher", name="o/a"),
            write(write_id=3, day=1, id=2, ingester="fetcher", name="o/b")]
    got = owner_growth(spark.createDataFrame(rows, REPO_WRITE)).collect()
    assert [(r.owner, r.repos, r.stars) for r in got] == [("o", 2, 4)]


def test_lift_of_a_single_repository(spark):
    repo = lambda i, language, topics: (i, f"o/{i}", language, 2020, topics, 0, 0, "", 0, 0, 0)
    repos = spark.createDataFrame([repo(1, "Go", ["cli", "cli"]), repo(2, "Go", []), repo(3, "C", ["web"]), repo(4, "C", ["web"])], COMPACT_REPO)
    got = {(r.topic, r.language): (r.repos, r.share_pct, r.lift) for r in topic_language_lift(repos).collect()}
    assert got == {("cli", "Go"): (1, 50.0, 2.0), ("web", "C"): (2, 100.0, 2.0)}
