"""Properties that must hold whatever the data: partitioning does not change
results, counts add up, shares add to 100, merges are idempotent, and the
three rounding rules agree with their definitions."""

from __future__ import annotations

import decimal
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starlens.functions.numeric import round_exact, round_half_up_shortest, round_scaled
from starlens.operators import cells as C
from starlens.operators import topk as T
from starlens.operators.cleaning import STRICT
from starlens.operators.merge import upsert_writes
from starlens.sources import tables
from tests.helpers import spark_rows


def test_results_ignore_partitioning(spark, sf01):
    repos = tables.repo_snapshot(spark, sf01)
    for op in (C.star_averages, lambda r: T.top_per_cohort(r, 10), lambda r: C.market_share(C.cells(r))):
        assert spark_rows(op(repos.repartition(1))) == spark_rows(op(repos.repartition(17, "stars")))


def test_cell_counts_add_up(spark, sf01):
    repos = tables.repo_snapshot(spark, sf01)
    in_cells = repos.where(F.col("language").isNotNull() & F.col("created_year").isNotNull()).count()
    assert C.cells(repos).agg(F.sum("repo_count")).collect()[0][0] == in_cells


def test_star_shares_add_to_100(spark, sf01):
    shares = C.star_share(C.cells(tables.repo_snapshot(spark, sf01), STRICT))
    for row in shares.groupBy("year").agg(F.sum("share_pct_stars").alias("s")).collect():
        assert row["s"] is None or math.isclose(row["s"], 100.0, rel_tol=1e-9)


def test_upsert_is_idempotent(spark, sf01):
    snap, writes = tables.repo_snapshot(spark, sf01), tables.repo_writes(spark, sf01)
    once = upsert_writes(snap, writes)
    twice = upsert_writes(once.select(*snap.columns), writes)
    assert spark_rows(once) == spark_rows(twice)


def test_top_n_per_group_handles_a_hot_group(spark):
    # One group holds most rows; the two-stage top-n must match a plain sort.
    rows = [(i, "hot" if i % 10 else "cold", (i * 7919) % 1000) for i in range(5000)]
    df = spark.createDataFrame(rows, "id bigint, g string, v bigint")
    top = T.top_n_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 25, salt_buckets=8)
    got = {(r["g"], r["rank"]): r["id"] for r in top.collect()}
    for g in ("hot", "cold"):
        expected = sorted((r for r in rows if r[1] == g), key=lambda r: (-r[2], r[0]))[:25]
        assert [got[(g, k + 1)] for k in range(25)] == [r[0] for r in expected]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=50, max_size=200))
def test_rounding_rules(spark, values):
    # Add ties that decide between the rules.
    values = values + [0.125, 0.375, 1.005, 2.675, 0.025, 0.075, -0.125, 1367.445]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(round_scaled(F.col("x"), 2).alias("a"), round_exact(F.col("x"), 2).alias("b"),
                    round_half_up_shortest(F.col("x"), 2).alias("c")).collect()
    for v, row in zip(values, got):
        assert row["a"] == float(np.rint(v * 100) / 100) + 0.0
        assert row["b"] == round(v, 2) + 0.0
        half_up = decimal.Decimal(repr(v)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        assert row["c"] == float(half_up)


def test_stale_writes_ignore_block_size(spark, sf01):
    from starlens.operators.writelog import stale_writes
    writes = tables.repo_writes(spark, sf01)
    reference = spark_rows(stale_writes(writes, block_size=1 << 40))
    assert reference
    for size in (1, 7, 500):
        assert spark_rows(stale_writes(writes, block_size=size)) == reference


def test_positions_follow_the_order_across_partitions(spark):
    from starlens.plans.views import with_position
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        rows = [(i, (i * 7919) % 1013, f"k{(i * 31) % 97}") for i in range(3000)]
        df = spark.createDataFrame(rows, "id bigint, score bigint, label string").repartition(13)
        got = with_position(df, [F.desc("score"), F.asc("label"), F.asc("id")])
        out = {r["id"]: r["position"] for r in got.collect()}
    finally:
        spark.conf.set(key, previous)
    expected = sorted(rows, key=lambda r: (-r[1], r[2], r[0]))
    assert [out[r[0]] for r in expected] == list(range(1, len(rows) + 1))
