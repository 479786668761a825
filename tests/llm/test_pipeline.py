"""The whole preparation of a small corpus, stage by stage."""

import random

import corpus_pipeline
from starlens.llm.tokens import token_count

from .helpers import ODD, documents

WORDS = [a + b for a in "bdfgklmnprst" for b in ("ano", "elu", "iro", "osta", "uma", "yne", "arel", "imo")]


def made_up_text(rng, words=90):
    return "\n".join(" ".join(rng.choice(WORDS) for _ in range(10)) for _ in range(words // 10))


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(5)
    texts = [made_up_text(rng) for _ in range(60)]
    shared = made_up_text(rng, 60)  # a passage that two documents hold
    rows = [(100 + i, t, "en", "ab"[i % 3 == 0]) for i, t in enumerate(texts)]
    rows += [(200, texts[0].replace("\n", " "), "en", "a"), (201, made_up_text(rng) + "\n" + shared, "en", "a"),
             (202, shared + "\n" + made_up_text(rng), "en", "b"), *ODD]
    table = documents(spark, rows)
    for name in ("pass", "position", "source_weight"):
        table = table.selectExpr("*", f"concat('own ', doc_id) as {name}")
    table.write.parquet(f"{tmp_path}/documents.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == columns
        kept[name] = docs.collect()
        assert all(r["removed"] == "y" and r["pass"] == r["position"] == r["source_weight"] == f"own {r.doc_id}" for r in kept[name])
    ids = {name: {r.doc_id for r in found} for name, found in kept.items()}
    clean = set(range(100, 160))
    assert ids["quality rules"] == clean | {200, 201, 202}
    lines = {r.doc_id: r.text for r in kept["line dedup"]}
    assert shared in lines[201] and not set(shared.split("\n")) & set(lines[202].split("\n"))
    assert all(lines[100 + i] == t for i, t in enumerate(texts))
    assert ids["SimHash near-dedup"] == ids["mixing"] == clean | {201, 202}

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokens = docs.select(token_count().alias("n")).groupBy().sum("n").first()[0]
    assert sum(r.n_tokens for r in packed) == tokens
    assert {r.doc_id for r in packed} == clean | {201, 202}


def test_empty_table(spark, tmp_path):
    documents(spark, [(1, "x")]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
