"""Mix sources to target weights.

Sources weigh in by a power of their share of all tokens.  The power is found by
bisection, and the weights are realised by reading each source in whole,
freshly shuffled passes until its token budget is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared import settle, small, text_key

BUCKETS = 4096  # into which the last pass over a source is sorted to find its end
POINTS = 15  # exponents tried in one pass over the shares: four halvings
SPAN = float(1 << 62)


def words(text: str = "text") -> Column:
    """Tokens of a text, counted as words between white space."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \t-\r]+")), F.lit(0)).cast("long")


def mix(docs: DataFrame, tokens: Column, entropy: float | None = 0.9, repeats: float | None = 4.0,
        budget: int | None = None, seed: int = 42) -> DataFrame:
    """The documents as often as the mixture reads them.

    tokens: the length of a document.  entropy: flatten the shares until their
    entropy is this part of that of equal shares.  repeats: flatten no further
    than to where some source would be read more often than this.  budget: tokens
    to draw in total; the default is the least with which every source is read
    whole at least once, so nothing is lost.

    Adds source_weight, pass (0 for the first reading) and position: 0 to 1,
    in whose order the mixture is read, with the sources spread evenly.  Columns
    of these names are replaced.  A source's last pass ends with the document
    that reaches its budget.  A missing source is a source of its own.  Documents
    without tokens cost nothing and are drawn like others; a source that has no
    other documents is left out.
    """
    rows = docs.drop("source_weight", "pass", "position")
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    light = settle(docs.select(key.alias("_key"), identity().alias("_row"), tokens.cast("long").alias("_n"))).where("_n > 0")
    sources = light.groupBy("_key").agg(F.sum("_n").alias("_tokens"))
    total = sources.agg(F.sum("_tokens")).first()[0] or 0
    sources = settle(sources.withColumn("share", F.col("_tokens") / total))
    power = exponent(sources, entropy, repeats, budget / total if budget and total else None)

    weights = sources.withColumn("w", F.pow("share", F.lit(power)))
    norm, widest = weights.agg(F.sum("w"), F.max(F.col("_tokens") / F.col("w"))).first() if total else (1.0, 1.0)
    budget = budget or widest * norm
    weights = settle(weights.select("_key", "_tokens", (F.col("w") / norm).alias("source_weight"),
                                    (F.lit(float(budget)) * F.col("w") / norm / F.col("_tokens")).alias("_passes")))
    # A millionth of a pass is rounding, not a wish for one more document.
    weights = weights.withColumns({"_whole": F.floor(F.col("_passes") + 1e-6)})
    weights = settle(weights.join(last_ranks(light, weights, seed), "_key", "left"))

    own = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_whole") - F.isnull("_last").cast("long")))
    drawn = (rows.withColumns({"_key": key, "_row": identity()})
             .join(small(weights), "_key").where("_whole > 0 or _last is not null")
             .withColumn("pass", own)
             .withColumn("_rank", rank(F.col("pass"), seed))
             .where("pass < _whole or _rank <= _last")
             .withColumn("position", (F.col("pass") + F.col("_rank") / SPAN * F.least(F.lit(1.0), F.col("_passes") - F.col("pass")))
                         / F.col("_passes")))
    return drawn.select(*rows.columns, "source_weight", "pass", "position")


def identity() -> Column:
    """A number for a document, from its id and text."""
    return F.xxhash64("doc_id", text_key())


def rank(turn: Column, seed: int) -> Column:
    """Where a document stands in a pass over its source, from 0 to SPAN."""
    return F.shiftrightunsigned(F.xxhash64("_row", turn, F.lit(seed)), 2)


def exponent(sources: DataFrame, entropy: float | None, repeats: float | None, draw: float | None) -> float:
    """The smallest power from 0 to 1 that keeps to the entropy and the repeats.

    Both fall as the power rises, so the range is bisected.  Sums over the
    shares are all that is needed; one pass takes them for several powers.
    draw: the budget by all tokens.
    """
    n, least, most = sources.agg(F.count("*"), F.min("share"), F.max("share")).first()
    if not n:
        return 1.0

    def too_flat(a: float, z: float, logs: float) -> bool:
        passes = (draw * least ** (a - 1) / z) if draw else (most / least) ** (1 - a)
        return (entropy is not None and math.log(z) - a * logs / z > entropy * math.log(n)) or (repeats is not None and passes > repeats)

    low, high = 0.0, 1.0
    for _ in range(5):
        tried = [low + (high - low) * i / (POINTS + 1) for i in range(POINTS + 2)]
        power = lambda a: F.pow("share", F.lit(a))
        sums = sources.agg(*(F.sum(power(a)) for a in tried), *(F.sum(power(a) * F.log("share")) for a in tried)).first()
        flat = [a for a, z, logs in zip(tried, sums[:len(tried)], sums[len(tried):], strict=True) if too_flat(a, z, logs)]
        if not flat or flat[-1] >= high:  # even the flattest will do, or not even the shares as they are
            return high if flat else low
        low, high = flat[-1], tried[len(flat)]
    return high


def last_ranks(docs: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    """The rank at which the last, partial pass over each source ends.

    Buckets of ranks are summed first, so only the documents of the bucket in
    which the budget ends are sorted.
    """
    ends = weights.select("_key", "_whole", ((F.col("_passes") - F.col("_whole")) * F.col("_tokens")).alias("_left")).where("_passes - _whole > 1e-6")
    ranked = (docs.join(small(ends), "_key")
              .select("_key", "_n", "_left", rank(F.col("_whole"), seed).alias("_last"))
              .withColumn("_bucket", F.floor(F.col("_last") / (SPAN / BUCKETS))))
    before = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranked.groupBy("_key", "_bucket").agg(F.sum("_n").alias("_sum"), F.first("_left").alias("_left"))
    found = (sums.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
             .where("_before < _left and _before + _sum >= _left or _before = 0").groupBy("_key")
             .agg(F.max_by("_bucket", "_before").alias("_bucket"), F.max("_before").alias("_before")))
    found = settle(found)
    inside = Window.partitionBy("_key").orderBy("_last").rowsBetween(Window.unboundedPreceding, -1)
    return (ranked.join(small(found), ["_key", "_bucket"])
            .withColumn("_before", F.col("_before") + F.coalesce(F.sum("_n").over(inside), F.lit(0)))
            .where("_before < _left").groupBy("_key").agg(F.max("_last").alias("_last")))
