"""Prepare a corpus for training: filter, remove repeats, mix and pack.

``run`` applies STAGES in order to a folder's documents.  Every stage gets what
the one before it kept; each result is written before the next stage reads it, so
a lost executor or a restart never goes back further than one stage.

Documents without text, or with an empty one, have too few words and go in the first
stage.  Missing languages, sources and ids count as values of their own.  Of repeated
rows one stays, of rows that share an id but not their text each stands for itself.
Long texts are handled whole.  Further columns are handed on as they are, whatever
their names.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm import length_buckets, line_runs, mixing, outliers, simhash
from starlens.llm.tokens import token_count
from starlens.session import scratch_path


def _apart(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of the documents after a step that adds columns of its own: while it
    runs, columns that it doesn't read have names that it doesn't use."""
    names = {c: c if c in ("doc_id", "text", "lang", "source") else f"handed_on_{i}" for i, c in enumerate(docs.columns)}
    return step(docs.withColumnsRenamed(names)).select(*(F.col(new).alias(old) for old, new in names.items()))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the plain limits or are outliers of their language
    and source."""
    return outliers.keep_usual(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus; a document of which nothing is
    left goes."""
    left = _apart(docs, lambda d: line_runs.remove_repeated_lines(d).where("removed = 0 or text rlike '[^ \\t-\\r]'"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_each(docs, shingle=3, distance=2)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources; every document stays at least once."""
    return _apart(docs, lambda d: mixing.mix(d, mixing.words()))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents' tokens to batches of similar length."""
    return length_buckets.pack(docs.select("doc_id", token_count().alias("n_tokens")))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_dedup),
    ("mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.lower().replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
