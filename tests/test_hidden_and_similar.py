"""The fit of capped searches on known populations, and similar repositories against all pairs."""

from __future__ import annotations

import random
import re

from starlens.operators import hidden, similar
from starlens.schemas import COMPACT_REPO


def capped(draw, exponent, population, cap):
    """Made-up stars of a population, and the highest of them."""
    stars = sorted((int(draw.random() ** (-1 / exponent)) - 1 for _ in range(population)), reverse=True)
    return stars, stars[:cap]


def test_fit_recovers_known_populations(spark):
    draw = random.Random(1)
    known, rows, cells = {}, [], []
    for i in range(60):
        exponent, population, cap = draw.uniform(0.7, 1.6), draw.randint(3000, 40_000), draw.choice([500, 1000])
        stars, top = capped(draw, exponent, population, cap)
        known[i] = (exponent, population, sum(stars[cap:]))
        rows += [(i, s) for s in top]
        cells.append((i, cap, None if i % 2 else population))
    made = hidden.tail_estimates(spark.createDataFrame(rows, "cell int, stars bigint"),
                                 spark.createDataFrame(cells, "cell int, returned bigint, reported_total bigint"), ["cell"]).collect()
    assert len(made) == 60
    inside = 0
    for r in made:
        exponent, population, stars = known[r.cell]
        inside += r.fitted_low <= population <= r.fitted_high
        assert 0.65 < r.fitted_repos / population < 1.55
        if r.reported_total:  # the exponent is surer, and so are the hidden stars
            assert r.repos == population and r.hidden_repos == population - r.returned
            assert abs(r.exponent / exponent - 1) < 0.1 and abs(r.hidden_stars / stars - 1) < 0.35
    assert inside >= 52


def test_fit_of_odd_cells(spark):
    rows = [(1, 0)] * 5 + [(2, 7)] * 5 + [(3, None)] * 5 + [(4, 9), (4, 3), (4, None)]
    cells = [(1, 5, 50), (2, 5, None), (3, 5, 9), (4, 3, 2), (5, 1, 1)]
    found = {r.cell: r for r in hidden.tail_estimates(spark.createDataFrame(rows, "cell int, stars bigint"),
                                                      spark.createDataFrame(cells, "cell int, returned bigint, reported_total bigint"), ["cell"]).collect()}
    assert set(found) == {1, 2, 4}
    assert (found[1].hidden_repos, found[1].hidden_stars) == (45, 0)  # none has fewer than no stars
    assert (found[2].fitted_repos, found[2].repos) == (None, None)  # equal stars say nothing about the rest
    assert found[4].hidden_repos == 0  # the search reported fewer than it returned


def all_pairs(rows):
    sets = {}
    for i, name, language, _, topics, _, _, description, *_ in rows:
        words = {w.lower() for w in re.findall(r"[^\W_]+", description or "")} | {t.lower() for t in topics or [] if t}
        if language is not None and len(words) >= 5:
            sets[i] = (name, language, words)
    found = []
    for a in sets:
        for b in sets:
            both, either = len(sets[a][2] & sets[b][2]), len(sets[a][2] | sets[b][2])
            if a < b and sets[a][1] == sets[b][1] and 5 * both >= 4 * either:
                found.append((a, b, sets[a][0], sets[b][0], both / either))
    return sorted(found)


def test_similar_repositories_equal_all_pairs(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(25)] + ["Ünïcode", "字", "4"]
    rows = []
    for size in [*[draw.randint(3, 25) for _ in range(60)], 47, 48, 49, 59, 60, 61, 75, 300]:
        pool = words if size < 26 else [f"long{i}" for i in range(size)]
        base = draw.sample(pool, min(size, len(pool)))
        for _ in range(6):  # a project and edited copies of it
            copy = [w for w in base if draw.random() > 0.08] + draw.sample(words, draw.randint(0, 1 + size // 12))
            draw.shuffle(copy)
            tags = [copy.pop().upper() for _ in range(min(2, len(copy)))]
            rows.append((len(rows), draw.choice([None, f"n{len(rows)}"]), draw.choice(["Go", "Go", "go", None]), 2020, draw.choice([tags, [*tags, None, ""]]),
                         1, 1, " ".join(copy) + draw.choice(["", "  ", "!\n"]), None, None, None))
    rows += [(len(rows) + i, "same", "Go", 2020, None, 1, 1, "one two three four five", None, None, None) for i in range(12)]
    found = similar.renamed_repositories(spark.createDataFrame(rows, COMPACT_REPO)).collect()
    wanted = all_pairs(rows)
    assert len(wanted) > 200 and any(len(rows[a][7]) > 500 for a, *_ in wanted)
    assert sorted(map(tuple, found)) == wanted
    assert similar.renamed_repositories(spark.createDataFrame([], COMPACT_REPO)).collect() == []


def test_similar_repositories_are_joined_without_broadcasts(spark):
    rows = [(i, f"n{i}", "Go", 2020, None, 1, 1, f"one two three four {i % 3} more words", None, None, None) for i in range(9)]
    found = similar.renamed_repositories(spark.createDataFrame(rows, COMPACT_REPO))
    assert len(found.collect()) == 9
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
