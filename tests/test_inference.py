"""The naive Bayes language classifier: exact against a plain-Python
classifier on made-up data, and it learns a signal when there is one."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import regex

from starlens.operators.inference import cross_validated_accuracy, cross_validated_predictions, language_inference
from starlens.schemas import COMPACT_REPO
from starlens.sources import tables

# Made-up vocabularies: each language's repositories use mostly its own words.
WORDS = {"Go": ["goroutine", "channel", "gopher"], "Rust": ["borrow", "cargo", "crate"],
         "Python": ["pandas", "pip", "notebook"]}
SHARED = ["tool", "fast", "simple", "library"]


def made_up_repos(spark, n=600, seed=7, own=3, shared=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(sorted(WORDS))
        words = [rng.choice(WORDS[lang]) for _ in range(own)] + [rng.choice(SHARED) for _ in range(shared)]
        known = lang if i % 10 else None
        rows.append((i, f"owner{i % 17}/repo{i}", known, 2020, [rng.choice(WORDS[lang])], i, 0,
                     " ".join(words), 0, 0, 0))
    return spark.createDataFrame(rows, COMPACT_REPO), rows


def tokens(row):
    short = (row[1] or "").split("/")[-1]
    words = regex.split(r"[^\p{L}\p{N}]+", f"{short} {row[7] or ''}".lower())
    tags = ["#" + t.lower() for t in (row[4] or []) if t is not None]
    return [t for t in words + tags if t not in ("", "#")]


def brute_force_guess(train_rows, doc, alpha=1.0):
    counts = defaultdict(Counter)
    docs, totals = Counter(), Counter()
    for r in train_rows:
        docs[r[2]] += 1
        for t in tokens(r):
            counts[t][r[2]] += 1
            totals[r[2]] += 1
    vocab = len(counts)
    bag = Counter(tokens(doc))
    n = sum(bag.values())
    n_docs = sum(docs.values())

    def score(c):
        s = math.log(docs[c] / n_docs) + n * math.log(alpha / (totals[c] + alpha * vocab))
        return s + sum(k * math.log((counts[t][c] + alpha) / alpha) for t, k in bag.items() if counts[t][c])

    return min(docs, key=lambda c: (-score(c), c))


def test_cross_validation_matches_brute_force(spark):
    # Weak signal, so the classifier sometimes errs and the comparison bites.
    repos, rows = made_up_repos(spark, n=150, seed=3, own=1, shared=4)
    got = {r["id"]: (r["fold"], r["guess"]) for r in cross_validated_predictions(repos, folds=3).collect()}
    labeled = [r for r in rows if r[2] is not None]
    assert set(got) == {r[0] for r in labeled}
    for doc in labeled:
        fold = got[doc[0]][0]
        train = [r for r in labeled if got[r[0]][0] != fold]
        assert got[doc[0]][1] == brute_force_guess(train, doc), doc[0]


def test_accuracy_beats_majority_with_a_signal(spark):
    repos, _ = made_up_repos(spark)
    row = cross_validated_accuracy(repos).collect()[0]
    assert row["tested"] == 540
    assert row["accuracy"] >= 0.9 > row["baseline"]


def test_predicts_every_repository_without_language(spark, sf01):
    repos = tables.repo_snapshot(spark, sf01)
    missing = repos.where("language IS NULL").count()
    got = language_inference(repos)
    assert got.count() == missing
    assert got.where("predicted_language IS NULL").count() == 0


def test_inference_matches_brute_force(spark):
    repos, rows = made_up_repos(spark, n=200, seed=11, own=1, shared=4)
    labeled = [r for r in rows if r[2] is not None]
    got = {r["id"]: r["predicted_language"] for r in language_inference(repos).collect()}
    unlabeled = [r for r in rows if r[2] is None]
    assert set(got) == {r[0] for r in unlabeled}
    for doc in unlabeled:
        assert got[doc[0]] == brute_force_guess(labeled, doc), doc[0]


def one_word_repos(spark, rows):
    """Made-up repositories: (language, description) without names or topics."""
    return spark.createDataFrame([(i, "", lang, 2020, [], 0, 0, text, 0, 0, 0) for i, (lang, text) in enumerate(rows)], COMPACT_REPO)


def test_a_one_letter_word_decides(spark):
    repos = one_word_repos(spark, [("R", "r tool")] * 3 + [("Go", "go tool")] * 4 + [(None, "r")])
    assert [r["predicted_language"] for r in language_inference(repos).collect()] == ["R"]


def test_a_language_without_shared_words_can_win(spark):
    # "rare" occurs once among the many words of Go; Rust is far more common.
    repos = one_word_repos(spark, [("Go", "rare " + "word " * 50)] + [("Rust", "crate")] * 60 + [(None, "rare")])
    assert [r["predicted_language"] for r in language_inference(repos).collect()] == ["Rust"]
