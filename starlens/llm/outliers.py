"""Quality rules: plain limits, then robust outliers of text statistics.

What is usual differs by language and source, and junk must not shift what
counts as usual.  So each language and source gets a minimum covariance
determinant estimate: centre and scatter of the most concentrated share of its
documents.  Documents far from that centre are rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared import keep_matching, settle, small, text_key

SYMBOLS = "#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"!\"'()+,-./:;=?@[\\]^_`{}~"
SPAN = 8  # words in a window that counts as repeated

STATISTICS = ("doc_id bigint, lang string, source string, text_key bigint, n_words bigint, word_chars bigint, "
              "n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_lines bigint, n_capitals bigint, n_marks bigint")

# What documents are compared by.  Square roots even out the spread of character
# shares.  One repeated line says little in a short text, so these shares start
# from some lines and words without repeats.
VECTOR = (
    "sqrt(n_symbols / greatest(word_chars, 1))",
    "sqrt(n_capitals / greatest(word_chars, 1))",
    "sqrt(n_marks / greatest(word_chars, 1))",
    "n_dup_lines / (n_lines + 10)",
    "n_repeat_words / (n_words + 100)",
    "ln(greatest(word_chars, 1) / greatest(n_words, 1))",
)
SIZE = len(VECTOR)
# Smaller spreads count as this one: where hardly any text has symbols, a text
# with a few is no outlier.
FLOOR = 0.05
STILL = 0.005  # a determinant that falls by less, in its logarithm, has stopped falling
FIT = "stratum string, start int, center array<double>, whiten array<double>, logdet double"


def repeated_words(words: list[bytes], span: int = SPAN) -> int:
    """Words inside windows of ``span`` words that occur twice or more."""
    if len(words) <= span:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.array([ids.setdefault(w, len(ids)) for w in words], np.int64)
    size = 1
    while size < span:  # codes of windows, from the codes of two that overlap or touch
        step = min(size, span - size)
        codes = np.unique(codes[:-step] * (codes.max() + 1) + codes[step:], return_inverse=True)[1]
        size += step
    again = np.flatnonzero(np.bincount(codes)[codes] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[again] += 1
    edges[again + span] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The counts of STATISTICS, from n_words on.  Words are what ASCII white
    space separates; lines count if they hold a word."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return (len(words), len(text) - sum(map(text.count, " \t\n\r\v\f")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            len(raw) - len(raw.translate(None, CAPITALS)), len(raw) - len(raw.translate(None, MARKS)))


def measured(docs: DataFrame) -> DataFrame:
    """The statistics of every document, without its text."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            counts = np.array([text_statistics(t) for t in x.pop("text")], np.int64).reshape(len(x), -1)
            names = [c.split()[0] for c in STATISTICS.split(", ")][4:]
            yield pd.concat([x, pd.DataFrame(counts, columns=names, index=x.index)], axis=1)

    return docs.select("doc_id", "lang", "source", text_key().alias("text_key"), "text").mapInPandas(rows, STATISTICS)


def verdicts(docs: DataFrame, share: float = 0.75, confidence: float = 0.99999, least: int = 200,
             rounds: int = 50) -> DataFrame:
    """One row per document: its statistics, base_failed, distance and kept.

    base_failed: under 20 words, or over 30 % of the words in repeated
    windows.  The others are kept unless their robust distance exceeds what
    ``confidence`` of normal vectors stay below.

    share: the part of a group that its estimate rests on.  least: a language
    and source with fewer documents is judged with the rest of its language; if
    those are too few as well, with all such documents; and if these are too
    few, they are kept with distance null.  rounds: steps after which an estimate
    stands even if it still improves.  Missing languages and sources are
    groups like others; missing texts have no words and fail.
    """
    rows = settle(measured(docs).withColumns({
        "base_failed": F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"),
        "v": F.array(*map(F.expr, VECTOR))}))
    good = rows.where("not base_failed")
    named = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit(""))
    rows = rows.withColumns({"_lang": named("lang"), "_source": named("source")})
    groups = _groups(good.groupBy(named("lang").alias("_lang"), named("source").alias("_source")).count(), least)
    rows = settle(rows.join(small(groups), ["_lang", "_source"], "left").drop("_lang", "_source"))

    judged = rows.where("not base_failed and stratum is not null").select("stratum", "v")
    fit = estimates(judged, share, rounds)
    limit = _chi2(confidence, SIZE)
    far = rows.join(small(fit), "stratum", "left").withColumn("distance", F.when(~F.col("base_failed"), F.sqrt(_square())))
    return far.withColumn("kept", F.expr(f"not base_failed and coalesce(distance * distance <= {limit}, true)")).drop(
        "v", "center", "whiten", "logdet", "stratum")


def keep_usual(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, unchanged."""
    return keep_matching(docs, verdicts(docs).where("kept"))


def _groups(counts: DataFrame, least: int) -> DataFrame:
    """The stratum of each language and source; null if it is too small."""
    few = F.col("count") < least
    language = F.sum(F.when(few, F.col("count"))).over(Window.partitionBy("_lang"))
    counts = settle(counts.withColumn("rest", language))
    left = counts.where(few & (F.col("rest") < least)).agg(F.sum("count")).first()[0] or 0
    return settle(counts.select("_lang", "_source", F.when(~few, F.concat_ws("\n", "_lang", "_source"))
                                .when(F.col("rest") >= least, F.col("_lang"))
                                .when(F.lit(left >= least), F.lit("*")).alias("stratum")))


def estimates(rows: DataFrame, share: float, rounds: int = 50) -> DataFrame:
    """The centre and scatter of each stratum whose scatter has the least determinant.

    Each start is improved until its determinant stops falling; then the start with the
    smallest one wins.  rows: stratum and v.  The result has center, whiten (the
    inverse of the scatter's lower root) and logdet.
    """
    moving, done = _starts(rows), []
    for _ in range(rounds):
        new = _concentrate(rows, moving, share).withColumnsRenamed({"center": "_center", "whiten": "_whiten", "logdet": "_logdet"})
        falls = F.col("_logdet") < F.col("logdet") - STILL
        both = settle(moving.join(new, ["stratum", "start"]).withColumn("_falls", falls))
        done.append(both.where("not _falls").select(*moving.columns))
        moving = both.where("_falls").select("stratum", "start", *(F.col(f"_{c}").alias(c) for c in ("center", "whiten", "logdet")))
        if moving.isEmpty():
            break
    every = reduce(DataFrame.union, [moving, *done])
    best = every.groupBy("stratum").agg(F.min_by(F.struct("center", "whiten", "logdet"), F.struct("logdet", "start")).alias("f"))
    return settle(best.select("stratum", "f.*"))


def _starts(rows: DataFrame) -> DataFrame:
    """Several first estimates for each stratum.

    All start from the medians and the spreads between the quartiles.  The first takes
    the statistics as independent; the others take their correlations from vectors
    whose far values are pulled in, and from the vectors' directions alone.
    """
    fit = _medians(rows)
    z = F.array(*((F.col("v")[i] - F.col("center")[i]) * F.col("whiten")[i * SIZE + i] for i in range(SIZE)))
    length = F.greatest(F.sqrt(F.aggregate("z", F.lit(0.0), lambda s, x: s + x * x)), F.lit(1e-9))
    near = {"tanh": F.transform("z", F.tanh), "sign": F.transform("z", lambda x: x / F.col("length"))}
    flat = rows.join(small(fit), "stratum").select("stratum", z.alias("z")).withColumn("length", length).select(
        "stratum", *(x.alias(c) for c, x in near.items()))
    sums = flat.groupBy("stratum").agg(*(F.sum(F.col(c)[i] * F.col(c)[j]).alias(f"{c}{i}_{j}") for c in near for i in range(SIZE) for j in range(SIZE)))

    def correlated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            out = []
            for r in x.itertuples(index=False):
                spread, tables = np.diag(np.array(r[2]).reshape(SIZE, SIZE)), np.array(r[3:]).reshape(-1, SIZE, SIZE)
                out.append((r.stratum, 0, r.center, r.whiten, math.inf))
                for start, table in enumerate(tables, 1):
                    width = np.sqrt(np.maximum(np.diag(table), 1e-12))
                    root = np.linalg.cholesky(0.99 * table / np.outer(width, width) + 0.02 * np.eye(SIZE))
                    out.append((r.stratum, start, r.center, (np.linalg.inv(root) * spread).ravel().tolist(), math.inf))
            yield pd.DataFrame(out, columns=["stratum", "start", "center", "whiten", "logdet"])

    return settle(fit.join(sums, "stratum").mapInPandas(correlated, FIT))


def _medians(rows: DataFrame) -> DataFrame:
    """Medians, and spreads from the quartiles."""
    at = [F.percentile_approx(F.col("v")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(SIZE)]
    q = rows.groupBy("stratum").agg(*at)
    spread = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35, F.lit(FLOOR)) for i in range(SIZE)]
    return settle(q.select("stratum", F.array(*(F.col(f"q{i}")[1] for i in range(SIZE))).alias("center"),
                           F.array(*(1 / spread[i] if i == j else F.lit(0.0) for i in range(SIZE) for j in range(SIZE))).alias("whiten")))


def _square() -> Column:
    """The squared distance of v: of the whitened difference to the centre."""
    add = lambda xs: reduce(lambda a, b: a + b, xs)
    return add([F.pow(add([F.col("whiten")[i * SIZE + j] * (F.col("v")[j] - F.col("center")[j]) for j in range(i + 1)]), 2)
                for i in range(SIZE)])


def _concentrate(rows: DataFrame, fit: DataFrame, share: float) -> DataFrame:
    """Estimates from the ``share`` of each stratum nearest to its centre, by start.

    Distances fall in narrow bins; sums by bin are all that a step needs, so it
    is one pass over the rows, with few rows per stratum after it.
    """
    pairs = [(i, j) for i in range(SIZE) for j in range(i + 1)]
    sums = [F.count("*").alias("n"), *(F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(SIZE)),
            *(F.sum(F.col("v")[i] * F.col("v")[j]).alias(f"s{i}_{j}") for i, j in pairs)]
    binned = (rows.join(small(fit), "stratum").withColumn("bin", F.floor(32 * F.log(_square() + 1e-3)))
              .groupBy("stratum", "start", "bin").agg(*sums))
    whole = Window.partitionBy("stratum", "start")
    before = whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    inner = (binned.withColumns({"_before": F.coalesce(F.sum("n").over(before), F.lit(0)), "_all": F.sum("n").over(whole)})
             .where(F.col("_before") < share * F.col("_all")))
    names = ["n", *(f"s{i}" for i in range(SIZE)), *(f"s{i}_{j}" for i, j in pairs)]
    total = inner.groupBy("stratum", "start").agg(*(F.sum(c).alias(c) for c in names))
    # The nearest share of a normal distribution spreads less than the whole.
    shrink = share / _chi2_below(_chi2(share, SIZE), SIZE + 2)

    def scatters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            out = []
            for r in x.itertuples(index=False):
                center = np.array(r[3:3 + SIZE]) / r.n
                scatter = np.zeros((SIZE, SIZE))
                for (i, j), s in zip(pairs, r[3 + SIZE:], strict=True):
                    scatter[i, j] = scatter[j, i] = s / r.n - center[i] * center[j]
                scatter = shrink * scatter + FLOOR ** 2 * np.eye(SIZE)
                root = np.linalg.cholesky(scatter)
                out.append((r.stratum, r.start, center.tolist(), np.linalg.inv(root).ravel().tolist(), 2 * float(np.log(np.diag(root)).sum())))
            yield pd.DataFrame(out, columns=["stratum", "start", "center", "whiten", "logdet"])

    return total.mapInPandas(scatters, FIT)


def _chi2(p: float, n: int) -> float:
    """The p-quantile of the chi-squared distribution, by its cube-root normal form."""
    return n * (1 - 2 / (9 * n) + NormalDist().inv_cdf(p) * math.sqrt(2 / (9 * n))) ** 3


def _chi2_below(x: float, n: int) -> float:
    """The part of the chi-squared distribution below x."""
    return NormalDist().cdf(((x / n) ** (1 / 3) - 1 + 2 / (9 * n)) / math.sqrt(2 / (9 * n)))
