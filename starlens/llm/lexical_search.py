"""Ranked search for a set of short items in all documents, without an index.

One automaton holds the terms of all items and counts them while it runs over each
text.  Two passes are made: the first finds how rare each term is, the second scores
what the first has counted.  Items come in blocks of bounded size, so neither the
automaton nor what is sent to the executors grows with the number of items.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.operators.topk import top_n_per_group

from .shared import settle

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# The bytes of terms, with A-Z as a-z; all others become the space that guards a term's ends.
GUARDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
BLOCK = 4_000_000  # characters of terms in an automaton
CELLS = 2_000_000  # scores that a task sums at a time
NO_ID = (1 << 63) - 1  # stands for a missing doc_id, after all others


def terms(text: str | Column = "text") -> Column:
    """The distinct terms of a text; A-Z count as a-z."""
    text = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), 0))


def automaton(words: list[str]) -> ahocorasick.Automaton:
    """Finds words between guards, in texts read byte by byte, by their place in the list."""
    found = ahocorasick.Automaton()
    for i, word in enumerate(words):
        found.add_word(f" {word} ".encode().decode("latin-1"), i)
    if words:
        found.make_automaton()
    return found


def count_terms(text: str | None, searched: ahocorasick.Automaton) -> tuple[int, Counter]:
    """The number of terms in a text, and how often it holds each searched one."""
    guarded = b" %b " % (text or "").encode().translate(GUARDED)
    inside = np.frombuffer(guarded, np.uint8) != 32
    n = int(np.count_nonzero(inside[1:] & ~inside[:-1]))
    return n, Counter(map(itemgetter(1), searched.iter(guarded.decode("latin-1")))) if n and len(searched) else Counter()


def search(docs: DataFrame, items: DataFrame, top: int = 50, block: int = BLOCK) -> DataFrame:
    """item_id, rank, doc_id and score of each item's ``top`` documents.

    docs: doc_id and text; items: item_id and text; other columns are ignored.  A
    document scores for each of an item's terms, once each: more for rare terms and
    for many occurrences, less for long documents.  Equal scores rank by doc_id.
    Documents without any of the terms don't appear, nor do items without terms.
    Rows that repeat an item_id are one item with the terms of all.  Every row of
    documents counts and ranks as a document, repeated ones too; a missing doc_id
    comes last among equals.
    """
    wanted = items.select("item_id", F.explode(terms()).alias("term")).distinct()
    wanted = settle(wanted)
    blocks = math.ceil((wanted.agg(F.sum(F.length("term") + 2)).first()[0] or 0) / block)
    results = [_search_block(docs, wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i), top) for i in range(blocks)]
    found = docs.sparkSession.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id bigint, score bigint")
    for result in results:
        found = found.union(result)
    return found


def _search_block(docs: DataFrame, wanted: DataFrame, top: int) -> DataFrame:
    rows = wanted.collect()
    words = sorted({r.term for r in rows})
    place = {word: i for i, word in enumerate(words)}
    names = list(dict.fromkeys(r.item_id for r in rows))
    number = {name: i for i, name in enumerate(names)}
    counted = settle(docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                                 _scanned(words)("text").alias("c")).select("doc_id", "c.*").where("n > 0"))
    documents, length = counted.agg(F.count("*"), F.sum("n")).first()
    rarity = np.zeros(len(words), np.int64)
    for term, holding in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        rarity[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))

    users: list[list[int]] = [[] for _ in words]
    for r in rows:
        users[place[r.term]].append(number[r.item_id])
    relative = F.expr(f"50 + cast(50 * n as decimal(20, 0)) * {documents}BD div {length or 1}BD")
    best = (counted.where(F.size("terms") > 0).select("doc_id", relative.alias("m"), "terms", "counts")
            .mapInPandas(_scorer(rarity, users, len(names), top), "item bigint, doc_id bigint, score bigint"))
    ranked = top_n_per_group(best, ["item"], [F.desc("score"), F.asc("doc_id")], top)
    named = docs.sparkSession.createDataFrame(list(enumerate(names)), f"item bigint, item_id {wanted.schema['item_id'].dataType.simpleString()}")
    return ranked.join(named, "item").select("item_id", F.col("rank").cast("int").alias("rank"),
                                             F.when(F.col("doc_id") < NO_ID, F.col("doc_id")).alias("doc_id"), "score")


def _scanned(words: list[str]):
    made = []

    @F.pandas_udf("n bigint, terms array<int>, counts array<int>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        if not made:  # once in each task
            made.append(automaton(words))
        found = [count_terms(text, made[0]) for text in texts]
        return pd.DataFrame({"n": [n for n, _ in found], "terms": [list(c) for _, c in found], "counts": [list(c.values()) for _, c in found]})

    return scan.asNondeterministic()


def _scorer(rarity: np.ndarray, users: list[list[int]], items: int, top: int):
    """Scores documents and keeps the best of each item in a task."""
    degree = np.array([len(u) for u in users], np.int64)
    start = np.concatenate([[0], np.cumsum(degree)])
    user = np.array([i for u in users for i in u], np.int64)

    def scores(batch: pd.DataFrame) -> np.ndarray:
        """One row a document, one column an item."""
        doc = np.repeat(np.arange(len(batch)), batch["terms"].map(len))
        term, tf = (np.concatenate(batch[c].tolist()).astype(np.int64) for c in ("terms", "counts"))
        part = rarity[term] * (1_000_000_000 * tf // (1000 * tf + 20 * batch["m"].to_numpy()[doc]))
        n = degree[term]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)  # among the items with this term
        cell = np.repeat(doc, n) * items + user[np.repeat(start[term], n) + nth]
        # Sums stay far below 2^53, so they are exact in doubles.
        return np.bincount(cell, np.repeat(part, n), len(batch) * items).astype(np.int64).reshape(-1, items)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.DataFrame({"item": [], "doc_id": [], "score": []}, dtype="int64")
        for batch in batches:
            work = np.cumsum(batch["terms"].map(lambda t: int(degree[t].sum())).to_numpy() + items) // CELLS
            for _, part in batch.groupby(work, sort=False):
                table = scores(part)
                last = np.partition(table, -top, axis=0)[-top] if len(table) > top else np.zeros(items, np.int64)
                doc, item = np.nonzero((table > 0) & (table >= last))
                found = pd.DataFrame({"item": item, "doc_id": part["doc_id"].to_numpy()[doc], "score": table[doc, item]})
                kept = pd.concat([kept, found]).sort_values(["item", "score", "doc_id"], ascending=[True, False, True])
                kept = kept[kept.groupby("item").cumcount() < top]
        yield kept

    return best
