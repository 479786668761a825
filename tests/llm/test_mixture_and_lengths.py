import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from starlens.llm import length_buckets, length_histogram, mixing, tokens

from .helpers import ODD, documents


def corpus(spark):
    draw = random.Random(8)
    sizes = {"a": 3000, "b": 600, "c": 250, None: 150}
    return documents(spark, [(i, "w " * draw.randint(1, 30), "en", s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))])


def test_mixture_meets_entropy_and_reads_all(spark):
    docs = corpus(spark)
    mixed = mixing.mix(docs, mixing.words(), entropy=0.85, repeats=None)
    rows = mixed.groupBy("source").agg(F.sum(mixing.words()).alias("n"), F.first("source_weight").alias("w"), F.countDistinct("doc_id").alias("d")).collect()
    assert abs(-sum(r.w * math.log(r.w) for r in rows) / math.log(4) - 0.85) < 1e-4
    total = sum(r.n for r in rows)
    assert all(abs(r.n / total - r.w) < 0.005 for r in rows)
    assert {r.source: r.d for r in rows} == {"a": 3000, "b": 600, "c": 250, None: 150}
    early = mixed.where("position < 0.25").groupBy("source").agg(F.sum(mixing.words()).alias("n")).collect()
    assert all(abs(r.n / total * 4 - next(x.w for x in rows if x.source == r.source)) < 0.04 for r in early)


def test_mixture_keeps_to_repeats_and_budget(spark):
    docs = corpus(spark)
    mixed = mixing.mix(docs, mixing.words(), entropy=1.0, repeats=3.0)
    assert mixed.agg(F.max("pass")).first()[0] <= 3
    per = mixed.groupBy("source").agg(F.sum(mixing.words()).alias("n")).join(docs.groupBy("source").agg(F.sum(mixing.words()).alias("all")), F.expr("true")).count()
    assert per == 16
    drawn = mixing.mix(docs, mixing.words(), entropy=1.0, repeats=None, budget=8000)
    sums = [r.n for r in drawn.groupBy("source").agg(F.sum(mixing.words()).alias("n")).collect()]
    assert all(2000 <= n < 2030 for n in sums)


def test_mixture_of_odd_rows(spark):
    docs = documents(spark, ODD)
    found = mixing.mix(docs, mixing.words())
    assert found.columns == [*docs.columns, "source_weight", "pass", "position"]
    assert {r.doc_id for r in found.where("pass = 0").collect()} == {r[0] for r in ODD}
    assert mixing.mix(docs.limit(0), mixing.words()).collect() == []
    assert mixing.mix(docs.limit(0), mixing.words(), budget=100).collect() == []


def test_token_counts_equal_encoding_whole_texts(spark):
    draw = random.Random(9)
    encoding = tokens.encoding(tokens.vocabulary())
    parts = ["word", " ", " ", "  ", "\n", "\n\n", "\t", "It's", "don't", "é", " ", "12,5", "-", "Ünï", "    ", " \n"]
    texts = [t for _, t, *_ in ODD] + ["".join(draw.choice(parts) for _ in range(draw.randrange(30))) for _ in range(3000)]
    counts = tokens.WordCounts(tokens.vocabulary())
    assert [counts.tokens(t) for t in texts] == [len(encoding.encode_ordinary(t or "")) for t in texts]
    docs = documents(spark, ODD)
    assert docs.select(tokens.token_count().alias("n")).agg(F.sum("n")).first()[0] == sum(len(encoding.encode_ordinary(r[1] or "")) for r in ODD)


@pytest.mark.parametrize("space", [" ", "\n", "\u3000"])
def test_long_white_space_is_counted_exactly(space):
    encoding = tokens.encoding(tokens.vocabulary())
    counts = tokens.WordCounts(tokens.vocabulary())
    for n in (9_999, 10_000, 12_345):
        for text in (space * n, "a" + space * n, space * n + "word", "one" + space * n + "two " + space * n + " three"):
            assert counts.tokens(text) == len(encoding.encode_ordinary(text))
    half, whole = counts.tokens("a" + space * 2_500_001 + "b"), counts.tokens("a" + space * 5_000_001 + "b")
    assert whole - half == pytest.approx(half, abs=10)


def test_histogram_answers_every_limit(spark):
    draw = random.Random(10)
    sizes = [int(draw.expovariate(1 / 900)) for _ in range(800)] + [0, 0, 70_000]
    table = spark.createDataFrame([(n,) for n in sizes] + [(None,)], "n_tokens bigint")
    found = length_histogram.length_histogram(table).cache()
    sizes.append(0)
    for r in found.collect():
        assert (r.n_docs, r.docs_over, r.tokens_over, r.truncated_tokens) == (
            sizes.count(r.n_tokens), sum(n > r.n_tokens for n in sizes), sum(n for n in sizes if n > r.n_tokens), sum(min(n, r.n_tokens) for n in sizes))
    for limit in (0, 1, 777, 5000, 10 ** 6):
        r = length_histogram.at_limit(found, limit).first()
        assert (r.docs_over, r.truncated_tokens) == (sum(n > limit for n in sizes), sum(min(n, limit) for n in sizes))
    assert length_histogram.length_at(found, 0.5).first()[0] == sorted(sizes)[math.ceil(len(sizes) / 2) - 1]
    assert length_histogram.length_histogram(table.limit(0)).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_boundaries_leave_the_least_padding(seed):
    draw = random.Random(seed)
    lengths = sorted(draw.sample(range(1, 100), 9))
    counts = [draw.randint(1, 20) for _ in lengths]
    padding = lambda ends: sum(n * (min(e for e in ends if e >= x) - x) for x, n in zip(lengths, counts, strict=True))
    best = min(padding([*ends, lengths[-1]]) for k in range(4) for ends in itertools.combinations(lengths[:-1], k))
    found = length_buckets.boundaries(lengths, counts, 4)
    assert len(found) <= 4 and padding(found) == best


def test_packing_holds_every_token_once(spark):
    draw = random.Random(11)
    rows = [(i, draw.randint(1, 300)) for i in range(900)] + [(900, 5000), (901, 0), (902, None), (None, 7), (3, 9), (3, 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, n_tokens bigint")
    found = length_buckets.pack(docs, context=256, buckets=5, batch_tokens=2048).collect()
    assert sum(r.n_tokens for r in found) == sum(n or 0 for _, n in rows)
    assert sorted(r.start for r in found if r.doc_id == 900) == list(range(0, 5000, 256))
    assert len({r.padded_to for r in found}) <= 5 and all(r.n_tokens <= r.padded_to <= 256 for r in found)
    batches = {}
    for r in found:
        batches.setdefault((r.padded_to, r.batch), []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) and len(s) * size <= 2048 for (size, _), s in batches.items())
    full = [len(s) == 2048 // size for (size, _), s in batches.items()]
    assert full.count(False) <= 5
    assert length_buckets.pack(docs.limit(0)).collect() == []
    assert length_buckets.pack(docs.where("n_tokens is null or n_tokens = 0")).collect() == []
