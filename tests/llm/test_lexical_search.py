import math
import random
import re
from collections import Counter

from starlens.llm import lexical_search

from .helpers import ODD, documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs, items, top):
    """The ranking by going through all documents for each item."""
    words = lambda text: re.findall(lexical_search.TERM, (text or "").translate(LOWER))
    counted = [(i, Counter(words(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    number, total = len(counted), sum(sum(c.values()) for _, c in counted)
    found = []
    for item in {i for i, _ in items}:
        scores = []
        for doc, c in counted:
            m, score = 50 + 50 * sum(c.values()) * number // total, 0
            for t in {t for i, text in items if i == item for t in words(text)}:
                weight = math.floor(1000 * math.log((2 * number + 2) / (2 * sum(t in d for _, d in counted) + 1)))
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
            if score:
                scores.append((-score, doc is None, doc or 0))
        found += [(item, rank, None if none else doc, -score) for rank, (score, none, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=str)


def test_ranking_equals_going_through_all_documents(spark):
    draw = random.Random(6)
    vocabulary = ["the", "a", "ab", "b", "é", "Éa", "x1", "1", "字", "long", "word"] + [f"w{i}" for i in range(60)]
    text = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "\n", "-", "  ", "_"]) for _ in range(n))
    rows = [(i, text(draw.randrange(50)), "en", "a") for i in range(400)] + ODD
    rows += [(1000 + i, "W1 w2 the the", "en", "a") for i in range(9)]  # ties
    items = [(i, text(12)) for i in range(8)] + [(8, None), (9, " .,- "), (10, "nothing has this"), (3, "w5 w6"), (11, "THE w1"), (12, "a a a")]
    table = spark.createDataFrame([(*r, "x") for r in items], "item_id bigint, text string, score string")
    docs = documents(spark, rows)
    wanted = plain([r[:2] for r in rows], items, 15)
    for block in (lexical_search.BLOCK, 100):  # one automaton, then several
        found = lexical_search.search(docs.repartition(5), table, top=15, block=block).collect()
        assert sorted(map(tuple, found), key=str) == wanted
    assert lexical_search.search(docs.limit(0), table).collect() == []
    assert lexical_search.search(docs, table.limit(0)).collect() == []


def test_tasks_keep_the_best_of_many_documents(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "CELLS", 50)
    draw = random.Random(7)
    rows = [(i, " ".join(draw.choice("abcdefg") for _ in range(draw.randint(1, 30))), "en", "a") for i in range(500)]
    items = [(1, "a b"), (2, "c"), (3, "d e f g a")]
    found = lexical_search.search(documents(spark, rows).coalesce(2), spark.createDataFrame(items, "item_id bigint, text string"), top=7).collect()
    assert sorted(map(tuple, found), key=str) == plain([r[:2] for r in rows], items, 7)
