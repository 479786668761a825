"""Delete passages of lines that repeat an earlier place of the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import settle, text_key

GRAM = 2  # units that are hashed together
WINDOW = 3  # of that many hashes in a row, the smallest is a fingerprint
RUN = GRAM + WINDOW - 1  # units of the shortest run that is sure to share one
RUN_WORDS = 50  # a line of so many words is a run by itself


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines to delete: doc_id, text_key and the array ``removed`` of line
    numbers from 0, for documents that have some.

    A run is RUN lines in a row, or fewer if they hold RUN_WORDS words: a long
    line stands for several units.  A run is deleted where the same one occurs
    earlier, in a document with a smaller doc_id or further up in the same one,
    so the first occurrence of every passage stays.  Lines are compared without
    the spaces around them, and their words are runs of anything but white space;
    blank lines are skipped and stay.  Missing ids come last.  Repeated rows of one
    document share their fate.

    Winnowing keeps the work small: of the hashes of neighbouring units only
    window minima are shuffled.  Equal runs have equal minima, so positions are
    joined by those, and only around a minimum found twice are the runs that
    reach to both sides of it compared.
    """
    rows = units(docs).select("doc_id", "text_key", "units.line", "units.hash")
    rows = settle(rows.where(F.size("hash") >= RUN))
    grams = F.transform(F.sequence(F.lit(0), F.size("hash") - GRAM),
                        lambda i: F.struct(F.xxhash64(F.slice("hash", i + 1, GRAM)).alias("print"), i.alias("at")))
    least = F.array_distinct(F.transform(F.sequence(F.lit(0), F.size("hash") - RUN),
                                         lambda i: F.array_min(F.slice("grams", i + 1, WINDOW))))
    near = rows.withColumn("grams", grams).withColumn("least", F.explode(least)).select(
        "doc_id", "text_key", "least.print", "least.at", "line", "hash")
    start = F.greatest(F.col("at") - WINDOW + 1, F.lit(0))
    near = settle(near.select(
        "doc_id", "text_key", "print", "at",
        *(F.slice(c, start + 1, F.col("at") + RUN - start).alias(c) for c in ("line", "hash"))))

    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key", "at")
    twice = lambda rows, key: settle(
        rows.groupBy(key).agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first < last").select(F.col(key).alias("_key"), "first"))
    prints = twice(near, "print")
    around = near.join(prints, F.col("print") == F.col("_key"))
    runs = around.select("doc_id", "text_key", start.alias("_from"), "line", "hash", F.explode(
        F.sequence(F.lit(0), F.size("hash") - RUN)).alias("_i"))
    runs = settle(runs.select(
        "doc_id", "text_key", (F.col("_from") + F.col("_i")).alias("at"),
        F.slice("line", F.col("_i") + 1, RUN).alias("lines"),
        F.xxhash64(F.slice("hash", F.col("_i") + 1, RUN)).alias("run")))
    later = runs.join(twice(runs, "run"), F.col("run") == F.col("_key")).where(place > F.col("first"))
    return (later.select("doc_id", "text_key", F.explode(F.array_distinct("lines")).alias("line"))
            .groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("removed")))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with the text that is left after ``repeated_lines``, and
    ``removed``, how many lines went (replacing a column of that name).

    All rows stay, also those whose text was a copy and is empty now.  Missing
    texts stay missing.
    """
    gone = settle(repeated_lines(docs)).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("removed").alias("_gone"))
    docs = docs.drop("removed")
    joined = docs.join(gone, docs["doc_id"].eqNullSafe(gone["_id"]) & (text_key(docs["text"]) == gone["_key"]), "left")
    joined = joined.withColumn("_lines", F.when(F.col("_gone").isNotNull(), _lines("text")))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.col("_lines")[i]), "\n"))
    return joined.select(*(text.alias(c) if c == "text" else F.col(c) for c in docs.columns),
                         F.coalesce(F.size("_gone"), F.lit(0)).alias("removed"))


def units(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and the lines with words as an array of (line, hash).

    A line stands for one unit, or up to RUN if it is long, in such a way that
    lines of RUN_WORDS words together always make up RUN units.
    """
    lines = F.transform(F.transform(_lines("text"), lambda x: F.btrim(x, F.lit(" \t\r"))), lambda x, i: F.struct(
        i.alias("line"), F.xxhash64(x).alias("hash"), F.regexp_count(x, F.lit("[^ \t-\r]+")).alias("n")))
    several = lambda x: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(RUN), F.ceil(x["n"] * RUN / RUN_WORDS)).cast("int")),
        lambda k: F.struct(x["line"].alias("line"), F.xxhash64(x["hash"], k).alias("hash")))
    return docs.select("doc_id", text_key().alias("text_key"),
                       F.flatten(F.transform(F.filter(lines, lambda x: x["n"] > 0), several)).alias("units"))


def _lines(text: str) -> Column:
    return F.split(text, "\n")
