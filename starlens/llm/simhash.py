"""Near duplicates by 64-bit text fingerprints.

A fingerprint holds the majority of each bit over the hashes of all word
shingles, so texts that share most shingles differ in few bits.  Pairs within
the allowed distance are found by chains of equal segments instead of
comparing all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .shared import keep_matching, settle, text_key

SEGMENTS = 8  # of 8 bits each
BUCKET = 64  # fingerprints that are compared pair by pair
SLICE = 1 << 16  # hashes whose bits are unpacked at a time


def fingerprint(text: str | None, shingle: int = 3) -> str:
    """The fingerprint as 16 hexadecimal digits; zero for a text without words.

    Words are what ASCII white space separates; A-Z count as a-z.  A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return "0" * 16
    parts = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), SLICE):
        bits = np.unpackbits(hashes[i:i + SLICE].view(np.uint8).reshape(-1, 8), axis=1)
        ones += np.count_nonzero(bits, axis=0)
    return np.packbits(2 * ones > len(hashes)).tobytes().hex()


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, text_key and fingerprint of every document."""
    @F.pandas_udf("string")
    def digits(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, shingle))

    return docs.select("doc_id", text_key().alias("text_key"), digits("text").alias("fingerprint"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row per document: doc_id, text_key, fingerprint, component_id.

    Documents are linked when their fingerprints differ in ``distance`` bits
    or fewer; component_id is the smallest doc_id that links lead to, the
    document's own included.  Missing and empty texts have fingerprint zero
    and are linked like others.  Repeated rows each get a row.  A component
    without any doc_id has component_id null.
    """
    return _grouped(docs, shingle, distance).drop("root")


def _grouped(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``near_duplicates`` with ``root``, which tells components apart even where a
    repeated or missing doc_id gives several of them the same name."""
    if distance not in (0, 1, 2):
        raise ValueError("distance must be 0, 1 or 2")
    marked = settle(fingerprints(docs, shingle).withColumn("bits", _number("fingerprint")))
    distinct = settle(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(close_pairs(distinct.select("bits"), distance))
    member = distinct.join(roots, distinct["bits"] == roots["node"], "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root"))
    member = settle(member)
    first = settle(member.groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = settle(member.join(first, "root").select(F.col("bits").alias("_bits"), "component_id", "root"))
    return (marked.join(named, F.col("bits") == F.col("_bits"))
            .select("doc_id", "text_key", "fingerprint", "component_id", "root"))


def keep_one_each(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The documents without near duplicates: of each component the one with
    the smallest id stays, once."""
    found = _grouped(docs, shingle, distance)
    first = found.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("k"))
    return keep_matching(docs, first.select("k.doc_id", "k.text_key")).dropDuplicates(["doc_id", "text"])


def close_pairs(distinct: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) that join all numbers in ``bits`` within the distance.

    The 64 bits form a ring of segments.  If two fingerprints differ in d bits
    or fewer, the ring has a place from where every chain of n segments holds
    n * d / SEGMENTS differences or fewer.  While that budget is below one the
    segments must be equal: they are the key of a bucket.  Longer chains prune
    the pairs of a bucket before the distance itself is taken.

    A bucket of more than BUCKET fingerprints, as a large group of edited
    copies makes, isn't compared pair by pair.  Its members are listed under
    all numbers that differ from them in one bit at most: two fingerprints
    within two bits share such a number, and those that share one are within
    two bits.  (For a distance of one the number must itself be a fingerprint.)
    """
    none = distinct.select(F.col("bits").alias("a"), F.col("bits").alias("b")).limit(0)
    if not distance:
        return none
    width = 64 // SEGMENTS
    same = next(n for n in range(SEGMENTS, 0, -1) if n * distance < SEGMENTS)  # segments that must be equal
    turned = lambda i: F.expr(f"(bits << {i * width}) | shiftrightunsigned(bits, {64 - i * width})") if i else F.col("bits")
    placed = distinct.select("bits", F.explode(F.array(*(
        F.struct(F.lit(i).alias("place"), turned(i).alias("ring")) for i in range(SEGMENTS)))).alias("p"))
    placed = placed.select("bits", "p.place", "p.ring", F.shiftrightunsigned("p.ring", 64 - same * width).alias("key"))
    shared = settle(placed.groupBy("place", "key").agg(F.count("*").alias("n")).where("n > 1"))
    placed = settle(placed.join(shared, ["place", "key"]))

    few = placed.where(F.col("n") <= BUCKET)
    left, right = few.alias("x"), few.alias("y")
    differ = F.col("x.ring").bitwiseXOR(F.col("y.ring"))
    chains = F.lit(True)
    for n in range(same + 1, SEGMENTS):
        chains = chains & (F.bit_count(F.shiftrightunsigned(differ, 64 - n * width)) <= n * distance // SEGMENTS)
    pairs = (left.join(right, (F.col("x.place") == F.col("y.place")) & (F.col("x.key") == F.col("y.key"))
                       & (F.col("x.bits") < F.col("y.bits")))
             .where(chains & (F.bit_count(differ) <= distance))
             .select(F.col("x.bits").alias("a"), F.col("y.bits").alias("b")))

    many = placed.where(F.col("n") > BUCKET).select("bits").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.expr(f"1L << {i}") for i in range(64)))
    around = many.select("bits", F.explode(flips).alias("flip"))
    around = around.select("bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("near"))
    if distance == 1:  # a neighbour in the list is itself a fingerprint
        dense = around.join(many.select(F.col("bits").alias("near")), "near").select(F.col("near").alias("a"), F.col("bits").alias("b"))
    else:
        around = settle(around)
        least = settle(around.groupBy("near").agg(F.min("bits").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n"))
        dense = around.join(least, "near").select("a", F.col("bits").alias("b"))
    return pairs.union(dense)


def _number(digits: str) -> Column:
    """Hexadecimal digits as a signed 64-bit number."""
    half = lambda at: F.conv(F.substring(digits, at, 8), 16, 10).cast("long")
    return F.shiftleft(half(1), 32).bitwiseOR(half(9))
