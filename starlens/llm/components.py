"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import settle


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each linked node: columns node, root.

    ``links`` has two numeric columns, a and b; direction, repeats and links
    to oneself don't matter.  ``root`` is the smallest node that can be
    reached.  Roots themselves have no row, nor have nodes without links.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  The links
    turn into stars around the roots in a number of rounds that grows with the
    logarithm of the longest path.
    """
    stars = settle(_down(links.select(F.col("a"), F.col("b"))))
    seen = _digest(stars)
    while seen[0]:
        both = stars.union(stars.select("b", "a"))
        least = settle(both.groupBy("a").agg(F.min("b").alias("m"))
                       .select(F.col("a").alias("n"), F.least("a", "m").alias("m")))
        wide = both.join(least, F.col("a") == F.col("n")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        wide = settle(_down(wide))
        least = settle(wide.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n"))
        moved = wide.join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = settle(_down(moved.union(least.select("n", "m"))))
        now = _digest(stars)
        if now == seen:
            break
        seen = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _down(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
