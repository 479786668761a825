"""starlens: code-repository metadata analytics on Apache Spark.

The package turns landed search responses, ingest write logs and exported
repository snapshots into a keyed repository table, and computes language and
topic statistics by creation year: counts, star averages, rankings, market
share, year-over-year growth, top repositories and dashboard views.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
DataFrame API, so Catalyst plans it and whole-stage code generation runs it.
The sub-packages are:

``functions``  column expressions (rounding rules, JSON field access, text)
``sources``    readers and writers (tables, NDJSON exports, search pages, results)
``operators``  cleaning, aggregation, window, top-k, merge and crawl operators
``plans``      multi-step jobs (publishing, ingest, ordered dashboard views)
``streaming``  Structured Streaming versions of the write-log and page jobs
"""

__version__ = "0.1.0"
