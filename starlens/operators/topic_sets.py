"""What topic tags say together: rules between them, communities, and years of fashion.

A repository's tags are the distinct elements of its topics that aren't null or
empty, compared exactly.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.session import checkpoint_root

LEAST_REPOS = 5
ROUNDS = 20


def _tags() -> Column:
    return F.array_distinct(F.filter("topics", lambda t: t.isNotNull() & (t != F.lit(""))))


def topic_rules(repos: DataFrame, least: int = LEAST_REPOS, percent: int = 1) -> DataFrame:
    """Every rule of the frequent tag sets: repositories with all tags of ``antecedent``
    carry ``consequent`` too in the part ``confidence``, which is ``lift`` times what it
    is among all repositories with tags.

    A set is frequent if at least ``least`` repositories and that percentage of those
    with tags carry all of it.  Sets are grown from prefix trees of the tags, which
    hold equal beginnings once, and are spread over the tasks by their rarest tag.
    """
    checkpoint_root(repos.sparkSession)
    baskets = repos.select(_tags().alias("items")).where(F.size("items") > 0).checkpoint()
    total = baskets.count()
    enough = max(least, -(-total * percent // 100))
    if total < enough:
        return repos.sparkSession.createDataFrame([], "antecedent array<string>, consequent string, support bigint, confidence double, lift double")
    # Half a repository less, so that rounding never asks for one more.
    grown = FPGrowth(itemsCol="items", minSupport=(enough - 0.5) / total).fit(baskets).freqItemsets
    sets = grown.select(F.array_sort("items").alias("items"), F.col("freq").alias("support")).checkpoint()
    split = sets.where(F.size("items") > 1).select("support", "items", F.explode("items").alias("consequent"))
    split = split.select("support", "consequent", F.filter("items", lambda t: t != F.col("consequent")).alias("antecedent"))
    with_all = sets.select(F.col("items").alias("antecedent"), F.col("support").alias("_with"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("support").alias("_alone"))
    confidence = F.col("support") / F.col("_with")
    return split.join(with_all, "antecedent").join(alone, "consequent").select(
        "antecedent", "consequent", "support", confidence.alias("confidence"), (confidence / (F.col("_alone") / F.lit(total))).alias("lift"))


def topic_communities(repos: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Tags grouped by which ones repositories use together.

    Two tags are linked if they occur together more often than chance has it; the
    surplus is the strength.  Each tag begins as its own label.  In every round all tags
    at once take the label to which their links are strongest in sum, the smallest of
    equals, until nothing changes or ``rounds`` are over.  A community is named after its
    smallest tag.
    """
    checkpoint_root(repos.sparkSession)
    baskets = repos.select(_tags().alias("tags")).where(F.size("tags") > 0)
    carried = baskets.select(F.explode("tags").alias("topic")).groupBy("topic").agg(F.count("*").alias("repos")).checkpoint()
    total = baskets.count()
    together = (baskets.select(F.explode("tags").alias("a"), "tags").select("a", F.explode("tags").alias("b")).where("a < b")
                .groupBy("a", "b").agg(F.count("*").alias("both")))
    wide = lambda c: F.col(c).cast("decimal(19, 0)")
    one, other = carried.select(F.col("topic").alias("a"), F.col("repos").alias("_a")), carried.select(F.col("topic").alias("b"), F.col("repos").alias("_b"))
    links = (together.join(one, "a").join(other, "b")
             .select("a", "b", (wide("both") * F.lit(total).cast("decimal(19, 0)") - wide("_a") * wide("_b")).alias("strength")).where("strength > 0"))
    links = links.union(links.select("b", "a", "strength")).checkpoint()

    labels = carried.select("topic", F.col("topic").alias("label"))
    for _ in range(rounds):
        pulls = links.join(labels.select(F.col("topic").alias("b"), "label"), "b").groupBy("a", "label").agg(F.sum("strength").alias("pull"))
        taken = pulls.groupBy("a").agg(F.min_by("label", F.struct(-F.col("pull"), "label")).alias("_new"))
        moved = labels.join(taken, F.col("topic") == F.col("a"), "left").select("topic", F.coalesce("_new", "label").alias("label"), F.col("label").alias("_old")).checkpoint()
        labels = moved.drop("_old")
        if moved.where("label <> _old").isEmpty():
            break
    named = labels.groupBy("label").agg(F.min("topic").alias("community"), F.count("*").cast("int").alias("community_tags"))
    return labels.join(named, "label").join(carried, "topic").select("topic", "community", "community_tags", "repos")


def topic_bursts(repos: DataFrame) -> DataFrame:
    """In which creation years each tag was in fashion.

    A tag in fashion is carried by twice its usual part of repositories.  Of all
    sequences of years in and out of fashion, the one is taken under which the counts
    are likeliest, if each start of a fashion costs the logarithm of the number of
    years; of equals the one with fewer years in fashion.  A tag that half of all
    repositories carry can't be in fashion.
    """
    dated = repos.where("created_year is not null and created_year <> 0").select(F.col("created_year").alias("year"), _tags().alias("tags"))
    years = dated.groupBy("year").agg(F.count("*").alias("year_repos"))
    carried = dated.select("year", F.explode("tags").alias("topic")).groupBy("topic", "year").agg(F.count("*").alias("repos"))
    calendar = sorted(map(tuple, years.collect()))  # no more rows than calendar years
    if not calendar:
        return repos.sparkSession.createDataFrame([], "topic string, year int, repos bigint, year_repos bigint, in_fashion boolean")
    tags = carried.groupBy("topic").agg(F.map_from_entries(F.collect_list(F.struct("year", "repos"))).alias("_in"), F.sum("repos").alias("_repos"))
    in_year = [F.struct(F.lit(year).alias("year"), F.coalesce(F.try_element_at("_in", F.lit(year)), F.lit(0)).cast("bigint").alias("repos"),
                        F.lit(n).cast("bigint").alias("year_repos")) for year, n in calendar]
    rows = tags.withColumns({"_years": F.array(*in_year), "_usual": F.col("_repos") / F.lit(sum(n for _, n in calendar))})
    fashion = F.when(F.col("_usual") * 2 < 1, _likeliest(math.log(len(calendar)))).otherwise(F.transform("_years", lambda _: F.lit(False)))
    zipped = rows.select("topic", F.explode(F.arrays_zip(F.col("_years").alias("y"), fashion.alias("in_fashion"))).alias("z"))
    return zipped.select("topic", "z.y.year", "z.y.repos", "z.y.year_repos", "z.in_fashion")


def _likeliest(start: float) -> Column:
    """The best states of the years in _years.

    After each year only two sequences can still win: the best that ends in fashion and
    the best that doesn't.  ``score`` is what a sequence saves against never being in
    fashion.
    """
    usual = F.col("_usual")
    empty = F.array().cast("array<boolean>")
    state = lambda score, n, path: F.struct(score.alias("score"), n.alias("n"), path.alias("path"))
    better = lambda a, b: F.when((a["score"] > b["score"]) | ((a["score"] == b["score"]) & (a["n"] <= b["n"])), a).otherwise(b)

    def year(best: Column, y: Column) -> Column:
        gain = y["repos"] * math.log(2) + (y["year_repos"] - y["repos"]) * (F.log1p(-2 * usual) - F.log1p(-usual))
        out, inside = best["out"], best["in"]
        begun = state(out["score"] - start, out["n"], out["path"])
        before = better(inside, begun)
        stays = better(out, inside)
        return F.struct(state(stays["score"], stays["n"], F.concat(stays["path"], F.array(F.lit(False)))).alias("out"),
                        state(before["score"] + gain, before["n"] + 1, F.concat(before["path"], F.array(F.lit(True)))).alias("in"))

    zero = F.struct(state(F.lit(0.0), F.lit(0), empty).alias("out"), state(F.lit(float("-inf")), F.lit(0), empty).alias("in"))
    return F.aggregate("_years", zero, year, lambda best: better(best["out"], best["in"])["path"])
