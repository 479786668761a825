import numpy as np

from starlens.llm.near_vectors import near_vectors

from .helpers import components

SCHEMA = "vec_id bigint, embedding array<float>, label string, n_links string"


def test_links_and_components_against_all_pairs(spark):
    random = np.random.default_rng(12)
    base = random.standard_normal((1500, 24))
    near = np.repeat(base[:60], 5, axis=0) + 0.25 * random.standard_normal((300, 24))
    group = base[70] + 0.2 * random.standard_normal((400, 24))
    x = np.vstack([base, near, group, base[:20], 3 * base[20:40]]).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), "l", "n") for i, v in enumerate(x)], SCHEMA)
    found = {r.vec_id: r for r in near_vectors(table).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    links = np.array([found[i].n_links for i in range(len(x))])
    assert (links <= linked.sum(1)).all() and links.sum() >= 0.98 * linked.sum()
    some = [i for i in range(len(x)) if linked[i].any()]
    root = {i: i for i in range(len(x))}
    while True:
        new = {i: min(root[i], *(root[j] for j in np.flatnonzero(linked[i]))) for i in some}
        if all(root[i] == r for i, r in new.items()):
            break
        root |= new
    assert np.mean([found[i].component_id == root[i] for i in range(len(x))]) > 0.99
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]),
            (8, [None, 1.0]), (9, [1.0, 0.0, 0.0]), (None, [1.0, 0.01]), (10, [0.0, 1.0]), (11, [1e-30, 0.0]), (None, None)]
    table = spark.createDataFrame([(*r, "l", "n") for r in rows], SCHEMA)
    found = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in near_vectors(table).collect() if r.vec_id or r.n_links)
    assert found == [(0, 4, 1), (1, 4, 1), (2, 4, 1), (2, 4, 1), *((i, 0, i) for i in range(3, 11)), (11, 4, 1)]
    assert near_vectors(table.limit(0)).count() == 0
    assert components([1, 2], lambda a, b: False) == {1: 1, 2: 2}


def test_long_vectors_in_double_precision(spark):
    random = np.random.default_rng(3)
    x = random.standard_normal((300, 1536))
    x[100:200] = x[:100] + 0.3 * random.standard_normal((100, 1536))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table).collect()}
    assert found == {i: (int(i < 200), i - 100 if 100 <= i < 200 else i) for i in range(300)}
