import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from starlens.llm import simhash
from starlens.llm.components import connected_components

from .helpers import ODD, components, documents


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    parts = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64(" ".join(p).encode(), 42).intdigest() for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents_against_plain_fingerprints_and_components(spark):
    draw = random.Random(3)
    words = [f"W{i}" for i in range(50)]
    rows = [r for r in ODD if r[0] is not None]
    for i in range(100, 130):
        text = [draw.choice(words) for _ in range(300)]
        rows += [(3 * i, " ".join(text)), (3 * i + 1, " ".join(text)), (3 * i + 2, " ".join(text[:-1]) + " é")]
    found = simhash.near_duplicates(documents(spark, rows), 3, 2).collect()
    prints = [(i, plain_fingerprint(t)) for i, t, *_ in rows]
    assert sorted((r.doc_id, int(r.fingerprint, 16)) for r in found) == sorted(prints)
    nodes = sorted({p for _, p in prints})
    root = components(nodes, lambda a, b: (a ^ b).bit_count() <= 2)
    first = {}
    for i, p in sorted(prints):
        first.setdefault(root[p], i)
    assert {(r.doc_id, int(r.fingerprint, 16), r.component_id) for r in found} == {(i, p, first[root[p]]) for i, p in prints}


@pytest.mark.parametrize("distance", [1, 2])
def test_close_pairs_join_what_all_pairs_join(spark, distance):
    """Sparse fingerprints, and a dense group that doesn't fit into a bucket."""
    draw = random.Random(distance)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    centre, bits = draw.getrandbits(64), set()
    for _ in range(250):
        bits.add(centre ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(4))))
    for _ in range(100):
        x = draw.getrandbits(64)
        bits |= {x, x ^ (1 << draw.randrange(64)), x ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64))}
    table = spark.createDataFrame([(signed(x),) for x in bits], "bits bigint")
    pairs = simhash.close_pairs(table, distance)
    assert all(((r.a ^ r.b) & (2 ** 64 - 1)).bit_count() <= distance for r in pairs.collect())
    found = {r.node: r.root for r in connected_components(pairs).collect()}
    nodes = sorted(map(signed, bits))
    wanted = components(nodes, lambda a, b: ((a ^ b) & (2 ** 64 - 1)).bit_count() <= distance)
    assert {n: found.get(n, n) for n in nodes} == wanted


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ODD)
    left = simhash.keep_one_each(docs)
    assert left.columns == docs.columns
    # Texts without words are one group, whose smallest id is 1; the repeated row stays once.
    assert sorted((r.doc_id or 0, (r.text or "")[:4]) for r in left.collect()) == [
        (0, "no i"), (1, ""), (4, "anot"), (4, "one "), (5, "Ünïc"), (6, "x"), (7, "long")]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_long_paths(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.union(spark.createDataFrame([(500, 400), (400, 400), (500, 600)], "a bigint, b bigint"))
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 201)}, 500: 400, 600: 400}
    assert connected_components(links.limit(0)).count() == 0
