"""What any context limit costs: an exact histogram of document lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shared import settle

BLOCK = 1024  # lengths that are summed together before totals are carried over


def length_histogram(docs: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per length that occurs, with what follows from it as a limit.

    n_tokens, n_docs; docs_over and tokens_over: documents longer than this and
    their tokens; quantile: the part of all documents that is no longer;
    truncated_tokens: what is left if every document is cut to this length.
    Between two rows, truncated_tokens grows by docs_over for each token, so the
    table answers every limit (``at_limit``).  A missing length counts as 0.

    Suffix sums are taken within blocks of lengths and over the blocks, so no
    task needs all lengths.
    """
    counts = (docs.groupBy(F.coalesce(F.col(length), F.lit(0)).cast("long").alias("n_tokens")).agg(F.count("*").alias("n_docs"))
              .withColumns({"_block": F.floor(F.col("n_tokens") / BLOCK), "_sum": F.col("n_tokens") * F.col("n_docs")}))
    counts = settle(counts)
    after = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("_block").agg(F.sum("n_docs").alias("_d"), F.sum("_sum").alias("_t"))
    so_far = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0))
    blocks = blocks.select("_block", so_far("_d", after).alias("_d"), so_far("_t", after).alias("_t"))
    above = Window.partitionBy("_block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    total = counts.agg(F.sum("n_docs")).first()[0] or 0
    return (counts.join(blocks, "_block")
            .withColumns({"docs_over": F.col("_d") + so_far("n_docs", above), "tokens_over": F.col("_t") + so_far("_sum", above)})
            .withColumns({"quantile": 1 - F.col("docs_over") / F.lit(total),
                          "truncated_tokens": _all_tokens(counts) - F.col("tokens_over") + F.col("n_tokens") * F.col("docs_over")})
            .select("n_tokens", "n_docs", "docs_over", "tokens_over", "quantile", "truncated_tokens"))


def at_limit(histogram: DataFrame, limit: int) -> DataFrame:
    """One row on a limit: docs_over, tokens_over and truncated_tokens."""
    over = F.col("n_tokens") > limit
    part = lambda c: F.coalesce(F.sum(F.when(over, c)), F.lit(0))
    return histogram.agg(part(F.col("n_docs")).alias("docs_over"), part(F.col("n_docs") * F.col("n_tokens")).alias("tokens_over"),
                         F.coalesce(F.sum(F.col("n_docs") * F.least("n_tokens", F.lit(limit))), F.lit(0)).alias("truncated_tokens"))


def length_at(histogram: DataFrame, part: float) -> DataFrame:
    """One row: the smallest length that this part of all documents stays within."""
    return histogram.where(F.col("quantile") >= part).agg(F.min("n_tokens").alias("n_tokens"))


def _all_tokens(counts: DataFrame):
    return F.lit(counts.agg(F.sum("_sum")).first()[0] or 0)
