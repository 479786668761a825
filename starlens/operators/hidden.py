"""What a search's result cap hides.

A search sorted by stars returns its first results only, so a full cell lacks its
least-starred repositories, and every count and mean of it is biased.  Stars fall off
like a power: the part of a cell with ``s`` stars or more is (s + 1) ** -exponent.  The
exponent that makes the returned stars most likely, given that all others have fewer,
says how many others there are and how many stars they hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions import json as J
from starlens.operators.crawl import page_outcomes
from starlens.sources.search import CRAWL_COLUMNS, page_items

HALVINGS = 60
STEPS = 20


def hidden_repositories(pages: DataFrame, plan: DataFrame) -> DataFrame:
    """One row per language and year whose search reached its cap.

    Of several crawls of a cell, the one that collected most counts, then the latest
    run's.  ``repos`` is the number of all repositories: the total that the search
    reported, or ``fitted_repos`` if it reported none.  fitted_repos comes from the stars
    alone, and lies between ``fitted_low`` and ``fitted_high`` in 95 of 100 cells.
    """
    outcomes = page_outcomes(pages, plan).where("_consumed")
    crawls = outcomes.groupBy(*CRAWL_COLUMNS).agg(
        F.sum("_row._n").cast("bigint").alias("returned"), (F.count("*") == F.max("max_pages")).alias("_full"),
        F.max("_reported").alias("reported_total"), F.collect_list("_row.page_id").alias("_pages"))
    cell = ["query_language", "query_year"]
    best = crawls.groupBy(*cell).agg(F.max_by(F.struct(*crawls.columns), F.struct("returned", "run_id", "ingester")).alias("c")).select("c.*").where("_full")
    wanted = best.select(F.explode("_pages").alias("page_id"))
    items = page_items(pages.join(wanted, "page_id", "left_semi"))
    stars = items.select(*cell, J.exact_long(F.col("item"), "stargazers_count").alias("stars"))
    return tail_estimates(stars, best.select(*cell, "ingester", "run_id", "returned", "reported_total"), cell).withColumnsRenamed(
        {"query_language": "language", "query_year": "year"})


def tail_estimates(stars: DataFrame, cells: DataFrame, keys: list[str]) -> DataFrame:
    """``cells`` with what their highest stars tell about the rest.

    stars: one row per returned repository, with the keys and its stars (null if not
    known).  cells: the keys, ``returned`` and ``reported_total`` (null if not known).
    Cells without any stars are left out.
    """
    # All repositories with more stars than the least returned one are known, of those
    # with as many only some.  A whole number of stars stands for the middle of its step.
    values = stars.where("stars >= 0").groupBy(*keys, "stars").agg(F.count("*").alias("n"))
    seen = values.groupBy(*keys).agg(F.sum("n").alias("_n"), F.min("stars").alias("_low"), F.min_by("n", "stars").alias("_at_low"),
                                     F.sum(F.col("n") * F.log(F.col("stars") + 1.5)).alias("_logs"), F.sum(F.col("n") * F.col("stars")).alias("returned_stars"))
    rows = cells.join(seen, keys).withColumns({"_k": F.col("_n") - F.col("_at_low"), "_least": F.log(F.col("_low") + 2.0),
                                               "_logs": F.col("_logs") - F.col("_at_low") * F.log(F.col("_low") + 1.5)})
    # Without a total, only how the stars spread above the least one counts.
    tail = F.when(F.col("_k") > 0, F.col("_k") / (F.col("_logs") - F.col("_k") * F.col("_least")))
    part = F.exp(tail * F.col("_least"))
    error = F.exp(1.96 * F.log(part) / F.sqrt("_k"))
    estimate = lambda factor: F.when(tail > 0, F.greatest(F.round(F.col("_k") * factor).cast("bigint"), "returned"))
    rows = rows.withColumns({"fitted_repos": estimate(part),
                             "fitted_low": estimate(part / error),
                             "fitted_high": estimate(part * error), "_tail": tail})
    known = F.coalesce("reported_total", "fitted_repos")
    rows = rows.withColumn("repos", F.when(known.isNotNull(), F.greatest("returned", known)))
    rows = rows.withColumn("hidden_repos", F.col("repos") - F.col("returned"))
    rows = rows.withColumn("exponent", F.when(F.col("reported_total").isNull(), F.col("_tail")).otherwise(_exponent(F.col("repos") - F.col("_k"))))
    below = (F.col("repos") - F.col("_k")) * _mean_below(F.col("exponent"), F.col("_low")) - F.col("_at_low") * F.col("_low")
    most = F.col("hidden_repos") * F.col("_low")
    rows = rows.withColumn("hidden_stars", F.round(F.least(F.greatest(below, F.lit(0.0)), most)).cast("bigint"))
    return rows.select(*keys, *(c for c in cells.columns if c not in keys), "exponent", "fitted_repos", "fitted_low", "fitted_high", "repos",
                       "hidden_repos", "hidden_stars", (F.col("returned_stars") / F.col("_n")).alias("returned_mean"),
                       ((F.col("returned_stars") + F.col("hidden_stars")) / F.col("repos")).alias("estimated_mean"))


def _exponent(rest: Column) -> Column:
    """The likeliest exponent if ``rest`` repositories have no more stars than the least
    returned one.  The likelihood's slope falls as the exponent grows, so its zero is
    found by halving."""
    def halve(bounds: Column, _: Column) -> Column:
        middle = (bounds["low"] + bounds["high"]) / 2
        rising = F.col("_k") / middle - F.col("_logs") + rest * F.col("_least") / F.expm1(middle * F.col("_least")) > 0
        return F.struct(F.when(rising, middle).otherwise(bounds["low"]).alias("low"), F.when(rising, bounds["high"]).otherwise(middle).alias("high"))

    start = F.struct(F.lit(1e-6).alias("low"), F.lit(30.0).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), start, halve, lambda bounds: bounds["low"])


def _mean_below(exponent: Column, low: Column) -> Column:
    """The mean stars of repositories with ``low`` stars or fewer.

    It is the sum over s of the part with s stars or more: term by term at first, then
    as an integral.
    """
    at_least = lambda s: F.pow(s + 1.0, -exponent)
    few = F.aggregate(F.sequence(F.lit(0), F.least(low, F.lit(STEPS)).cast("int")), F.lit(0.0),
                      lambda total, s: total + F.when(s > 0, at_least(s)).otherwise(0.0))
    power = F.when(F.abs(exponent - 1) < 1e-6, F.lit(1e-6)).otherwise(1 - exponent)
    many = F.when(low > STEPS, (F.pow(low + 1.5, power) - F.pow(F.lit(STEPS + 1.5), power)) / power).otherwise(0.0)
    above = at_least(low + 1)
    return (few + many - low * above) / (1 - above)
