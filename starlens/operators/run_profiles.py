"""Small stored summaries of ingest runs.

A run's summary holds its number of writes and two sketches: one of its repository ids,
one of its stars.  Sketches can be united, so any range of runs is described from the
summaries alone, without the write log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.operators.writelog import dedupe_writes
from starlens.session import path_exists

SUMMARY = "run_id bigint, first_write bigint, writes bigint, ids binary, stars binary"
ID_BITS = 14  # errors of about 0.8 %
STAR_ITEMS = 800  # ranks are off by about 0.4 %


def summaries(writes: DataFrame) -> DataFrame:
    """One row per run.  A write that was delivered again counts once."""
    return dedupe_writes(writes.select("write_id", "run_id", "id", "stars")).groupBy("run_id").agg(
        F.min("write_id").alias("first_write"), F.count("*").alias("writes"),
        F.hll_sketch_agg("id", ID_BITS).alias("ids"), F.kll_sketch_agg_bigint("stars", STAR_ITEMS).alias("stars"))


def add_runs(writes: DataFrame, path: str) -> None:
    """Store the summaries of runs that aren't there yet, in files of their own."""
    new = summaries(writes)
    if path_exists(writes.sparkSession, path):
        new = new.join(stored(writes.sparkSession, path).select("run_id"), "run_id", "left_anti")
    new.write.mode("append").parquet(path)


def stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(path)


def _ids(sketch: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint")


def _median(sketch: Column) -> Column:
    return F.when(F.kll_sketch_get_n_bigint(sketch) > 0, F.kll_sketch_get_quantile_bigint(sketch, F.lit(0.5)))


def profile_of(runs: DataFrame) -> DataFrame:
    """One row on some runs' summaries together: writes, about how many repositories they
    wrote, and about the median of stars."""
    united = runs.agg(F.coalesce(F.sum("writes"), F.lit(0)).alias("writes"), F.hll_union_agg("ids").alias("i"), F.kll_merge_agg_bigint("stars").alias("s"))
    return united.select("writes", _ids(F.col("i")).alias("repos"), _median(F.col("s")).alias("median_stars"))


def profile_by_run(runs: DataFrame) -> DataFrame:
    """Each run beside all runs up to it, in the order of their first writes.

    There is one row of a few kilobytes per run, so one task unites them in turn.
    """
    so_far = Window.orderBy("first_write").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    united = runs.withColumns({"_writes": F.sum("writes").over(so_far), "_ids": F.hll_union_agg("ids").over(so_far),
                               "_stars": F.kll_merge_agg_bigint("stars").over(so_far)})
    return united.select("run_id", "writes", _ids(F.col("ids")).alias("repos"), F.col("_writes").alias("writes_to_date"),
                         _ids(F.col("_ids")).alias("repos_to_date"), _median(F.col("_stars")).alias("median_stars_to_date"))
