"""Pack documents into batches of similar length.

Sequences in a batch are padded to the length of their bucket.  The bucket
boundaries are those that leave the least padding over the whole corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import numbered, settle


def boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """The bucket lengths with the least padding.

    lengths: ascending and distinct.  ``best[j]`` is the least padding of the
    first j lengths; with each bucket more, the last bucket starts where the
    sum with what comes before is least.
    """
    size, n = np.array(lengths, np.float64), np.array(counts, np.float64)
    docs, tokens = np.concatenate([[0], np.cumsum(n)]), np.concatenate([[0], np.cumsum(n * size)])
    m = len(lengths)
    best, starts = np.full(m + 1, np.inf), []
    best[0] = 0
    for _ in range(min(buckets, m)):
        start, now = np.zeros(m + 1, np.int64), np.full(m + 1, np.inf)
        now[0] = 0
        for j in range(1, m + 1):
            padding = best[:j] + size[j - 1] * (docs[j] - docs[:j]) - (tokens[j] - tokens[:j])
            start[j] = np.argmin(padding)
            now[j] = padding[start[j]]
        best = now
        starts.append(start)
    ends, j = [], m
    for start in reversed(starts):
        if j:
            ends.append(int(lengths[j - 1]))
            j = start[j]
    return ends[::-1]


def pack(docs: DataFrame, length: str = "n_tokens", context: int = 8192, buckets: int = 16,
         batch_tokens: int = 65_536, seed: int = 42) -> DataFrame:
    """One row per sequence: doc_id, start and n_tokens say which tokens of which
    document it holds; padded_to, batch and slot say where it goes.

    Documents longer than ``context`` go on in further sequences, so no token is
    lost and at most ``context`` lengths reach the dynamic program, however many
    documents there are.  A batch holds as many sequences as fit into
    ``batch_tokens`` with their padding, one at least, and only the last batch of
    a bucket isn't full.  Sequences are shuffled within their bucket.
    Documents without tokens make no sequence; repeated rows make one each.
    """
    pieces = (docs.select("doc_id", F.col(length).cast("long").alias("_all")).where("_all > 0")
              .withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_all") - 1, F.lit(context).cast("long"))))
              .select("doc_id", "start", F.least(F.col("_all") - F.col("start"), F.lit(context)).alias("n_tokens"),
                      F.floor(F.rand(seed) * (1 << 40)).alias("_order")))
    pieces = settle(pieces)
    histogram = pieces.groupBy("n_tokens").count().orderBy("n_tokens").collect()
    ends = boundaries([r[0] for r in histogram], [r[1] for r in histogram], buckets)
    fits = F.array_min(F.filter(F.array(*map(F.lit, ends)), lambda e: e >= F.col("n_tokens"))) if ends else F.lit(0)
    placed = pieces.withColumn("padded_to", fits.cast("long"))
    room = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("padded_to", F.lit(1))), F.lit(1))
    return numbered(placed, "padded_to", "_order").select(
        "doc_id", "start", "n_tokens", "padded_to",
        F.floor(F.col("number") / room).alias("batch"), F.pmod("number", room).alias("slot"))
