"""Growth breaks, run profiles and star alerts against plain computations."""

from __future__ import annotations

import datetime
import itertools
import math
import os
import random
from fractions import Fraction

import pytest

from starlens.operators import breaks, run_profiles
from starlens.schemas import REPO_WRITE
from starlens.session import child_names
from starlens.sources import tables


def best_split(gains):
    """The starts of the best of all splits."""
    n = len(gains)

    def deviations(part):
        return sum((g - Fraction(sum(part), len(part))) ** 2 for g in part)

    price = 2 * math.log(n) / n * float(deviations(gains))
    tried = []
    for k in range(n):
        for cut in itertools.combinations(range(1, n), k):
            ends = [*cut, n]
            cost = float(sum(deviations(gains[a:b]) for a, b in zip([0, *cut], ends, strict=True))) + k * price
            tried.append((round(cost, 6), k, cut))
    return [0, *min(tried)[2]]


def test_breaks_equal_trying_all_splits():
    draw = random.Random(1)
    for _ in range(150):
        n = draw.randint(1, 9)
        gains = [draw.choice([0, 0, 1, 5, 40]) + draw.choice([0, 0, 30]) * (i > n / 2) for i in range(n)]
        assert breaks.level_changes(gains) == best_split(gains)
        assert breaks.level_changes([7 * g for g in gains]) == breaks.level_changes(gains)
    assert breaks.level_changes([3] * 12) == [0]
    assert breaks.level_changes([0] * 30 + [500] * 30 + [20] * 30) == [0, 30, 60]


def observations(writes):
    return sorted({(w.id, w.written_at, w.write_id, w.language, w.stars) for w in writes if w.id is not None and w.stars is not None},
                  key=lambda o: o[:3])


def test_growth_breaks_of_the_write_log(spark, sf01):
    writes = tables.repo_writes(spark, sf01)
    seen = observations(writes.collect())
    month = lambda at: at.year * 12 + at.month - 1
    first, last = min(month(o[1]) for o in seen), max(month(o[1]) for o in seen)
    series = {}
    for before, o in zip([None, *seen], seen):
        if o[3] is not None:
            gains = series.setdefault(o[3], [0] * (last - first + 1))
            gains[month(o[1]) - first] += o[4] - before[4] if before and before[0] == o[0] else 0
    wanted = []
    for language, gains in series.items():
        starts = breaks.level_changes(gains)
        for a, b in zip(starts, [*starts[1:], len(gains)], strict=True):
            wanted.append((language, datetime.date((first + a) // 12, (first + a) % 12 + 1, 1), b - a, sum(gains[a:b]) / (b - a)))
    assert sorted(map(tuple, breaks.growth_breaks(writes).collect())) == sorted(wanted)
    assert breaks.growth_breaks(writes.where("stars is null")).collect() == []


def test_ranges_of_runs_from_stored_summaries(spark, sf01, tmp_dir):
    path = f"{tmp_dir}/runs"
    writes = tables.repo_writes(spark, sf01)
    writes = writes.withColumn("run_id", (writes.write_id / 500).cast("bigint")).cache()  # more runs than the log has
    run_profiles.add_runs(writes.where("run_id < 4"), path)
    before = set(child_names(spark, path))
    run_profiles.add_runs(writes, path)
    assert before <= set(child_names(spark, path))  # stored summaries stay as they are
    runs = run_profiles.stored(spark, path)
    log = {w.write_id: w for w in writes.collect()}
    assert runs.count() == len({w.run_id for w in log.values()})

    def check(found, some, exact):
        assert found[0] == len(some)
        assert abs(found[1] - len({w.id for w in some if w.id is not None})) <= 0.05 * found[1]
        if exact:
            stars = sorted(w.stars for w in some if w.stars is not None)
            low, high = (stars.index(found[2]) + 1, len(stars) - stars[::-1].index(found[2]))
            assert low - 0.02 * len(stars) - 1 <= len(stars) / 2 <= high + 0.02 * len(stars) + 1

    for a, b in ((0, 3), (2, 2), (5, 9), (0, 99)):
        check(run_profiles.profile_of(runs.where(f"run_id between {a} and {b}")).first(), [w for w in log.values() if a <= w.run_id <= b], True)
    for r in run_profiles.profile_by_run(runs).collect():
        check((r.writes, r.repos), [w for w in log.values() if w.run_id == r.run_id], False)
        first = min(w.write_id for w in log.values() if w.run_id == r.run_id)
        upto = {w.run_id for w in log.values() if w.write_id <= first}
        check((r.writes_to_date, r.repos_to_date, r.median_stars_to_date), [w for w in log.values() if w.run_id in upto], True)
    assert tuple(run_profiles.profile_of(runs.limit(0)).first()) == (0, 0, None)


def test_profile_of_runs_without_ids_or_stars(spark, tmp_dir):
    path = f"{tmp_dir}/runs"
    row = dict.fromkeys(f.name for f in REPO_WRITE.fields)
    run_profiles.add_runs(spark.createDataFrame([row | {"write_id": i, "run_id": 1} for i in (1, 2, 2)], REPO_WRITE), path)
    assert [tuple(r) for r in run_profiles.profile_by_run(run_profiles.stored(spark, path)).collect()] == [(1, 2, 0, 2, 0, None)]


def plain_alerts(writes, least=100):
    found, by_id = [], {}
    for o in observations(writes):
        by_id.setdefault(o[0], []).append(o)
    for seen in by_id.values():
        for i, (repo, at, write, _, stars) in enumerate(seen):
            gains = [stars - e[4] for e in seen[:i] if at - e[1] <= datetime.timedelta(days=7)]
            if gains and max(gains) >= least:
                found.append((write, repo, at, stars, max(gains)))
    return sorted(found)
