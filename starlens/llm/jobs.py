"""Corpus jobs over a folder of Parquet tables.

Each takes the session and the folder that holds documents.parquet (doc_id, text,
lang, source), embeddings.parquet (vec_id, embedding) or benchmark.parquet (item_id,
text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (best_fit, fill_middle, length_buckets, length_histogram, lexical_search, licenses, line_runs, mixing,
               near_vectors, outliers, secrets, simhash)
from .token_ids import token_pieces
from .tokens import token_count


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document, and whether it is kept."""
    return outliers.verdicts(documents(spark, tables)).drop("text_key")


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """The reading order of a mixture that evens out the sources."""
    mixed = mixing.mix(documents(spark, tables), mixing.words())
    return mixed.select("doc_id", "source", "source_weight", "pass", "position")


def embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.9 or more."""
    return near_vectors.near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), cosine=0.9)


def context_limits(spark: SparkSession, tables: str) -> DataFrame:
    """Documents by encoded length, with what a context limit there cuts off."""
    return length_histogram.length_histogram(documents(spark, tables).select(token_count().alias("n_tokens")))


def text_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of three-word shingles, linked within two bits."""
    found = simhash.near_duplicates(documents(spark, tables), shingle=3, distance=2)
    return found.select("doc_id", "fingerprint", "component_id")


def texts_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """The texts without runs of lines that occur earlier."""
    return line_runs.remove_repeated_lines(documents(spark, tables)).select("doc_id", "removed", "text")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """The sequences of all documents, dealt to batches of similar length."""
    return length_buckets.pack(documents(spark, tables).select("doc_id", token_count().alias("n_tokens")))


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that every document states."""
    return licenses.labelled(documents(spark, tables))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document, found by models trained on the same documents."""
    docs = documents(spark, tables)
    return secrets.scan(docs, secrets.train_on(docs))


def middle_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Fill-in-the-middle samples of every document, as digests of the sample and of the
    text rebuilt from it."""
    made = fill_middle.fill_in_middle(documents(spark, tables), unit="line")
    return made.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(fill_middle.restored(), 256).alias("restored_sha256"))


def best_fit_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's tokens in pieces of up to 2048, packed into as few sequences."""
    cut = documents(spark, tables).select("doc_id", F.posexplode(token_pieces(longest=2048)).alias("piece", "ids"))
    pieces = cut.select("doc_id", "piece", (F.col("piece").cast("long") * 2048).alias("start"),
                        (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"))
    return best_fit.pack(pieces, capacity=2048)


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"), top=50)
