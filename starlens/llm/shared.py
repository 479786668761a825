"""Helpers that several corpus operators use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.session import checkpoint_root

# Largest table, in rows, that is sent to every executor.  Such tables hold a
# few numbers a row, so this is some tens of megabytes at most.
BROADCAST_ROWS = 100_000


def settle(df: DataFrame) -> DataFrame:
    """Compute a result once into the shared checkpoint folder.

    Later steps read those files, so a lost executor costs no recomputation,
    and a join sees plain rows that adaptive execution can split when a key
    is hot.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def small(df: DataFrame) -> DataFrame:
    """Mark a settled table for broadcasting if it has few enough rows; a
    larger one is left to a shuffled join."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def text_key(text: str | Column = "text") -> Column:
    """A number that stands for a text beside the document's id, so that rows
    which repeat an id with another text stay apart."""
    return F.coalesce(F.xxhash64(F.col(text) if isinstance(text, str) else text), F.lit(0))


def keep_matching(docs: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The documents whose (doc_id, text) is in ``keys``, which has the columns
    doc_id and text_key; ``how="left_anti"`` gives the others.  A missing id
    matches a missing id."""
    k = keys.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    match = docs["doc_id"].eqNullSafe(k["_id"]) & (text_key(docs["text"]) == k["_key"])
    return docs.join(k, match, how)


def numbered(rows: DataFrame, group: str, order: str, blocks: int = 1024) -> DataFrame:
    """Add ``number``: 0, 1, 2... within each value of ``group``.

    Rows are dealt to blocks by the random column ``order`` and numbered there;
    the sizes of the blocks before give each block its offset.  So no task
    gets a whole group, however large it is.
    """
    rows = rows.withColumn("_block", F.pmod(F.col(order), F.lit(blocks)))
    sizes = rows.groupBy(group, "_block").count()
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, "_block").orderBy(order)
    return (rows.withColumn("_row", F.row_number().over(inside))
            .join(offsets, [group, "_block"])
            .withColumn("number", F.col("_offset") + F.col("_row") - 1)
            .drop("_block", "_row", "_offset"))
