"""Months in which the star growth of a language changed its level."""

from __future__ import annotations

import math
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.as_of import with_previous
from starlens.operators.writelog import repo_writes
from starlens.session import checkpoint_root


def monthly_gains(writes: DataFrame) -> DataFrame:
    """Per language: ``first_month`` and ``gains``, the stars gained in every month that the
    log covers.

    An observation gains what its repository has more than at the observation before,
    however late either arrived.
    """
    checkpoint_root(writes.sparkSession)
    seen = repo_writes(writes).where("stars is not null").select("id", "written_at", "write_id", "language", "stars").checkpoint()
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("written_at") / 86_400).cast("int")), "month")
    first, last = seen.agg(F.min(month), F.max(month)).first()
    if first is None:
        return writes.sparkSession.createDataFrame([], "language string, first_month date, gains array<bigint>")
    gained = with_previous(seen, "id", ["written_at", "write_id"], "stars").where("language is not null")
    nth = F.months_between(month, F.lit(first)).cast("int").alias("nth")
    sums = gained.groupBy("language", nth).agg(F.sum(F.col("stars") - F.coalesce("previous", "stars")).alias("gain"))
    by_month = F.map_from_entries(F.collect_list(F.struct("nth", "gain")))
    months = (last.year - first.year) * 12 + last.month - first.month
    every = F.transform(F.sequence(F.lit(0), F.lit(months)), lambda i: F.coalesce(F.try_element_at("_gains", i), F.lit(0).cast("bigint")))
    return sums.groupBy("language").agg(by_month.alias("_gains")).select("language", F.lit(first).alias("first_month"), every.alias("gains"))


def level_changes(gains: list[int]) -> list[int]:
    """Where the stretches of steady growth begin.

    Of all splits the one with the least squared deviations from the means of its
    stretches, if a break costs 2 ln(n) / n of those from the mean of all n months; of
    equals the one with fewer breaks, then with earlier ones.  The best split of the
    months from i on takes the best one from the end of its first stretch.
    """
    n, sums = len(gains), [0]
    for gain in gains:
        sums.append(sums[-1] + gain)
    # Squares cancel out of all comparisons, so only what the means explain is summed.
    explains = lambda i, j: Fraction((sums[j] - sums[i]) ** 2, j - i)
    price = 2 * math.log(n) / n * float(sum(g * g for g in gains) - explains(0, n))
    if not price:
        return [0]
    best: list[tuple[Fraction, int, int]] = [(Fraction(0), -1, n)] * (n + 1)  # explained, breaks, end of the first stretch
    for i in reversed(range(n)):
        for j in range(i + 1, n + 1):
            explained, breaks = explains(i, j) + best[j][0], best[j][1] + 1
            more, fewer = explained - best[i][0], best[i][1] - breaks
            better = more > 0 if fewer == 0 else float(more) + fewer * price > 0
            if j == i + 1 or better:
                best[i] = explained, breaks, j
    starts = [0]
    while best[starts[-1]][2] < n:
        starts.append(best[starts[-1]][2])
    return starts


def growth_breaks(writes: DataFrame) -> DataFrame:
    """One row per language and stretch of months with steady star gains: its first
    month, its length and its mean gain."""
    @F.pandas_udf("array<struct<nth: int, months: int, mean_gain: double>>")
    def stretches(series: pd.Series) -> pd.Series:
        found = []
        for gains in series:
            gains = [int(g) for g in gains]
            starts = level_changes(gains)
            found.append([(a, b - a, sum(gains[a:b]) / (b - a)) for a, b in zip(starts, [*starts[1:], len(gains)], strict=True)])
        return pd.Series(found, dtype=object)

    found = monthly_gains(writes).select("language", "first_month", F.explode(stretches("gains")).alias("s"))
    return found.select("language", F.add_months("first_month", F.col("s.nth")).alias("from_month"), "s.months", "s.mean_gain")
