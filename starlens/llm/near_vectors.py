"""Near duplicates among embeddings.

Vectors are dealt to shards, each with a small-world graph of its own.  Every
shard is searched for the neighbours of all vectors; what is found counts only
if the cosine, taken in double precision, is high enough.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .shared import settle
from .small_world import BLOCK, SmallWorld

SHARDS = 8  # at least, so that small tables are spread as well
SHARD_BYTES = 128 << 20  # of vectors and links; more make more shards
LINK_BYTES = 160  # that a vector takes besides its components
RECALL = 0.99  # that a shard's beam must reach in its audit


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): vec_id, n_links,
    component_id, kept.

    n_links: other vectors with this cosine or more; component_id: the smallest
    vec_id that links lead to, the vector's own included; kept: whether that is
    its own.  Vectors that are missing, empty or zero or hold missing or infinite
    components link with nothing, nor do vectors of different lengths.  Repeated
    rows link with each other.  Rows without vec_id take part, but give no
    component their name.

    Equal vectors are searched once and counted as often as they occur.  Each pair
    of shards is a task of its own; it returns a row per linked vector, not per
    link, so a large group of near vectors stays small.  Of two shards, one sends its
    graph and the other only its vectors; each shard is searched for half of the
    others.  The number of pairs grows with the square of the number of shards: that
    is the price of searching every shard.
    """
    narrow = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = (vectors.select("vec_id", F.when(sound, F.col("embedding").cast("array<float>" if narrow else "array<double>")).alias("embedding"))
            .withColumn("key", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding"))))
    distinct = settle(rows.where("key is not null").groupBy("key").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")))
    total = distinct.agg(F.sum(F.size("embedding").cast("long") * (4 if narrow else 8) + LINK_BYTES)).first()[0] or 0
    shards = max(SHARDS, -(-total // SHARD_BYTES))
    placed = distinct.select("key", "copies", "embedding", F.size("embedding").alias("size"), F.pmod("key", F.lit(shards)).cast("int").alias("shard"))
    graphs = settle(placed.groupBy("size", "shard").applyInPandas(_graph(cosine), "size int, shard int, vectors binary, graph binary"))
    linked = settle(_pairs(graphs, shards).groupBy("size", "asking", "asked").applyInPandas(_links(cosine), "key bigint, n_links bigint, root bigint"))

    counts = linked.groupBy("key").agg(F.sum("n_links").alias("n"))
    roots = connected_components(linked.select(F.col("key").alias("a"), F.col("root").alias("b")))
    named = settle(distinct.drop("embedding").join(counts, "key", "left").join(roots, F.col("key") == F.col("node"), "left")
                   .select("key", "first_id", F.coalesce("root", "key").alias("root"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    first = settle(named.groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = settle(named.join(first, "root").select(F.col("key").alias("_key"), "n_links", "component_id"))
    return (rows.join(named, F.col("key") == F.col("_key"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _pairs(graphs: DataFrame, shards: int) -> DataFrame:
    """Both sides of each pair of shards: size, asking, asked, vectors, graph.

    Shards stand in a circle, and each asks those in the half after it and itself.
    So every shard's graph is sent equally often.
    """
    turned = graphs.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(shards // 2))))
    ask = turned.where("turn > 0").select("size", "turn", F.col("shard").alias("asking"), F.pmod(F.col("shard") + F.col("turn"), F.lit(shards)).alias("asked"),
                                          "vectors", F.lit(None).cast("binary").alias("graph"))
    answer = turned.select("size", "turn", F.pmod(F.col("shard") - F.col("turn"), F.lit(shards)).alias("asking"), F.col("shard").alias("asked"),
                           "vectors", "graph")
    once = (F.col("turn") * 2 < shards) | (F.col("asking") < F.col("asked"))
    # A number of partitions of its own, so that heavy pairs aren't put together for their few rows.
    return ask.union(answer).where(once).drop("turn").repartition(min(shards * (shards + 1), 20_000), "size", "asking", "asked")


def _unit(vectors: np.ndarray) -> np.ndarray:
    exact = vectors.astype(np.float64)
    exact /= np.abs(exact).max(1, keepdims=True)  # keeps squares in range
    return exact / np.linalg.norm(exact, axis=1, keepdims=True)


def _graph(cosine: float):
    """Builds a shard's graph and audits how wide a beam it needs."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")  # keys are hashes, so this order is random and always the same
        vectors = np.stack(rows["embedding"].to_numpy())
        world = SmallWorld(_unit(vectors))
        graph = {"beam": world.audited_beam(cosine, RECALL), "top": world.top, "layers": world.layers}
        return pd.DataFrame({"size": [vectors.shape[1]], "shard": rows["shard"].iloc[:1].to_numpy(),
                             "vectors": [pickle.dumps((rows["key"].to_numpy(), rows["copies"].to_numpy(), vectors))], "graph": [pickle.dumps(graph)]})

    return build


def _links(cosine: float):
    """Searches one shard for the neighbours of another's vectors, or of its own."""
    def search(sides: pd.DataFrame) -> pd.DataFrame:
        same = sides["asking"].iloc[0] == sides["asked"].iloc[0]
        if len(sides) < 2 and not same:  # no vectors of this length in the other shard
            return pd.DataFrame({c: np.array([], np.int64) for c in ("key", "n_links", "root")})
        answers = sides["graph"].notna()
        there_keys, there_copies, there = pickle.loads(sides["vectors"][answers].iloc[0])
        graph, there = pickle.loads(sides["graph"][answers].iloc[0]), _unit(there)
        keys, copies, asked = there_keys, there_copies, there
        if not same:
            keys, copies, asked = pickle.loads(sides["vectors"][~answers].iloc[0])
            asked = _unit(asked)
        world, n = SmallWorld.made(there, graph["top"], graph["layers"]), len(keys)
        keys = np.concatenate([keys, there_keys])
        links, root = np.zeros(len(keys), np.int64), np.arange(len(keys))
        if same:
            root[n:] = np.arange(n)
        for i in range(0, n, BLOCK):
            a, b = neighbours(world, there, asked[i:i + BLOCK], cosine, graph["beam"])
            a += i
            if same:
                a, b = a[a != b], b[a != b]
            np.add.at(links, a, there_copies[b])
            if not same:
                np.add.at(links, b + n, copies[a])
            _unite(root, a, b + n)
        some = np.flatnonzero(links)
        return pd.DataFrame({"key": keys[some], "n_links": links[some], "root": keys[root[some]]})

    return search


def neighbours(world: SmallWorld, exact: np.ndarray, queries: np.ndarray, cosine: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """All found pairs (query, vector) with this cosine or more.

    Where a beam is full of vectors that are near enough there may be more: it is
    widened, and beyond an eighth of the shard the query is compared with all.
    """
    left, pairs, slack = np.arange(len(queries)), [], 1e-5  # of single precision
    while len(left) and beam < len(exact) / 8:
        ids, like = world.search(queries[left].astype(np.float32), beam)
        full = like[:, -1] >= cosine - slack
        row, place = np.nonzero((like >= cosine - slack) & ~full[:, None])
        pairs.append((left[row], ids[row, place]))
        left, beam = left[full], beam * 4
    for i in range(0, len(left), 64):
        row, ids = np.nonzero(queries[left[i:i + 64]] @ exact.T >= cosine - slack)
        pairs.append((left[i:i + 64][row], ids))
    a, b = (np.concatenate([p[k] for p in pairs]).astype(np.int64) for k in (0, 1))
    step = max(1, (1 << 22) // exact.shape[1])
    sure = np.concatenate([np.einsum("id,id->i", queries[a[i:i + step]], exact[b[i:i + step]]) >= cosine
                           for i in range(0, max(len(a), 1), step)])
    return a[sure], b[sure]


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all vectors that the pairs join the same root."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            break
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root[:] = root[root]
