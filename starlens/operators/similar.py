"""Repositories that look like one project listed twice.

Pairs are found by what parts of their terms they share, not by comparing all repositories.
Two sets of n and m terms that are 80 % the same differ in at most (n + m) / 9 terms.  So if
terms are dealt into two parts more than that by their hash, at least two parts are equal.
Two parts together are a rare key even where every single term is common.  Long texts
would have many such keys; for them a single equal part is one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.session import checkpoint_root

LEAST_TERMS = 5
WORDS = r"[\p{L}\p{Nd}]+"
LONG = 20  # differing terms from which on sets are looked up by single parts


def terms(description: str = "description", topics: str = "topics") -> Column:
    """The distinct words and tags of a repository in lower case, sorted."""
    words = F.coalesce(F.regexp_extract_all(description, F.lit(WORDS), 0), F.array().cast("array<string>"))
    tags = F.coalesce(F.filter(topics, lambda t: t.isNotNull() & (t != "")), F.array().cast("array<string>"))
    return F.array_sort(F.array_distinct(F.transform(F.concat(words, tags), lambda t: F.lower(t))))


def renamed_repositories(repos: DataFrame) -> DataFrame:
    """Pairs of ids of one language whose terms are 80 % the same, with their similarity:
    the terms that both have by those that at least one has.

    Repositories with fewer than five terms or without a language take no part.  Those
    with equal terms are compared with others once, as one set.
    """
    checkpoint_root(repos.sparkSession)
    equal = Window.partitionBy("language", "terms")
    members = (repos.where("language is not null").select("id", "name", "language", terms().alias("terms"))
               .where(F.size("terms") >= LEAST_TERMS)
               .select("*", F.min("id").over(equal).alias("set"), F.count("*").over(equal).alias("copies")).checkpoint())
    sets = members.where("id = set").select("set", "language", "terms", "copies").distinct()
    copies = sets.where("copies > 1").select(F.col("set").alias("a"), F.col("set").alias("b"), F.lit(1.0).alias("similarity"))
    pairs = _similar_sets(sets).unionByName(copies)
    left, right = members.select(F.col("set").alias("a"), F.struct("id", "name").alias("x")), members.select(F.col("set").alias("b"), F.struct("id", "name").alias("y"))
    # Merge joins, here and below: Spark takes unpacked and exploded rows for small ones and would broadcast them.
    both = pairs.join(left.hint("merge"), "a").join(right.hint("merge"), "b").where("a <> b or x.id < y.id")
    one, other = F.least("x", "y"), F.greatest("x", "y")
    return both.select(one["id"].alias("id"), other["id"].alias("other_id"), one["name"].alias("name"), other["name"].alias("other_name"), "similarity")


def _similar_sets(sets: DataFrame) -> DataFrame:
    # Similar sets have 4/5 to 5/4 as many terms, so they differ in n / 5 to n / 4 at most.
    dealt = (sets.select("set", "language", F.size("terms").alias("n"), _odd_terms("terms").alias("odd"),
                         F.transform("terms", lambda t: F.xxhash64(t)).alias("hashes"))
             .select("*", F.explode(F.expr("sequence(n div 5, n div 4)")).alias("differ")).select("set", "n", "odd", "differ", _parts().alias("parts")))
    keyed = dealt.select("set", "n", "odd", "differ", F.explode(_keys()).alias("key"))
    x, y = keyed.alias("x"), keyed.alias("y")
    near = (x.join(y.hint("merge"), F.expr("""x.key = y.key and x.set < y.set and x.differ = y.differ and (x.n + y.n) div 9 = x.differ
                                              and bit_count(x.odd ^ y.odd) <= x.differ"""))
            .select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct())
    one = sets.select(F.col("set").alias("a"), F.col("language").alias("one_language"), F.col("terms").alias("one"))
    other = sets.select(F.col("set").alias("b"), F.col("language").alias("other_language"), F.col("terms").alias("other"))
    both, either = F.size(F.array_intersect("one", "other")), F.size(F.array_union("one", "other"))
    return (near.join(one.hint("merge"), "a").join(other.hint("merge"), "b").where("one_language = other_language")
            .select("a", "b", both.alias("both"), either.alias("either")).where("5 * both >= 4 * either")
            .select("a", "b", (F.col("both") / F.col("either")).alias("similarity")))


def _odd_terms(terms: str) -> Column:
    """For each of 64 groups of terms a bit that says if the set has an odd number of them;
    sets differ in at least as many terms as bits."""
    bit = lambda t: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64(t, F.lit(1)), F.lit(64)).cast("int"))
    return F.aggregate(terms, F.lit(0).cast("bigint"), lambda bits, t: bits.bitwiseXOR(bit(t)))


def _parts() -> Column:
    """Hashes of the parts that a set's terms are dealt into."""
    count = F.col("differ") + F.when(F.col("differ") < LONG, 2).otherwise(1)
    dealt = lambda i: F.filter("hashes", lambda h: F.pmod(h, count) == i)
    return F.transform(F.sequence(F.lit(0).cast("bigint"), count - 1), lambda i: F.xxhash64("language", "differ", i, F.array_sort(dealt(i))))


def _keys() -> Column:
    """Parts by twos or one by one: sets that differ in ``differ`` terms share a key."""
    after = lambda i: F.slice("parts", i + 2, F.size("parts"))
    two = F.flatten(F.transform("parts", lambda p, i: F.transform(after(i), lambda q: F.xxhash64(p, q))))
    return F.when(F.col("differ") < LONG, two).otherwise(F.col("parts"))


# Reference SQL (DuckDB): all pairs.
RENAMED_REPOSITORIES_SQL = """
WITH t AS (
  SELECT id, name, language, list_distinct(list_transform(list_concat(
           regexp_extract_all(coalesce(description, ''), '[\\p{L}\\p{Nd}]+'),
           coalesce(list_filter(topics, lambda x: x IS NOT NULL AND x <> ''), [])), lambda x: lower(x))) AS terms
  FROM repo_snapshot WHERE language IS NOT NULL),
p AS (
  SELECT a.id, b.id AS other_id, a.name, b.name AS other_name, len(list_intersect(a.terms, b.terms)) AS shared,
         len(a.terms) + len(b.terms) AS n
  FROM t a JOIN t b ON a.language = b.language AND a.id < b.id
  WHERE len(a.terms) >= 5 AND len(b.terms) >= 5)
SELECT id, other_id, name, other_name, CAST(shared AS DOUBLE) / (n - shared) AS similarity FROM p WHERE 5 * shared >= 4 * (n - shared)
"""
