"""Declared schemas of the repository data model.

Readers never infer a schema: one string-valued ``topics`` in a sample would
turn the whole column into a string.  Every field is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven-field compact repository record written by the fetcher and held
# by the exported snapshot.
COMPACT_FIELDS = ["id", "name", "language", "created_year", "topics", "stars",
                  "forks", "description", "watchers", "open_issues", "size"]

COMPACT_REPO = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("created_year", T.IntegerType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("stars", T.LongType()),
    T.StructField("forks", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("watchers", T.LongType()),
    T.StructField("open_issues", T.LongType()),
    T.StructField("size", T.LongType()),
])

# The sixteen-field extended record written by the collector.
EXTENDED_FIELDS = ["id", "name", "full_name", "owner", "html_url", "description",
                   "language", "stars", "forks", "watchers", "open_issues",
                   "topics", "created_at", "updated_at", "year", "collected_at"]

# The merged repository table: the union of both record shapes.
MERGED_FIELDS = ["id", "name", "full_name", "owner", "html_url", "description",
                 "language", "created_year", "year", "topics", "stars", "forks",
                 "watchers", "open_issues", "size", "created_at", "updated_at",
                 "collected_at"]

FIELD_TYPES = {
    "id": T.LongType(), "name": T.StringType(), "full_name": T.StringType(),
    "owner": T.StringType(), "html_url": T.StringType(),
    "description": T.StringType(), "language": T.StringType(),
    "created_year": T.IntegerType(), "year": T.IntegerType(),
    "topics": T.ArrayType(T.StringType()), "stars": T.LongType(),
    "forks": T.LongType(), "watchers": T.LongType(),
    "open_issues": T.LongType(), "size": T.LongType(),
    "created_at": T.StringType(), "updated_at": T.StringType(),
    "collected_at": T.StringType(),
}

EXTENDED_REPO = T.StructType([T.StructField(f, FIELD_TYPES[f]) for f in EXTENDED_FIELDS])
MERGED_REPO = T.StructType([T.StructField(f, FIELD_TYPES[f]) for f in MERGED_FIELDS])

# One landed search response: the request that produced it and its body.
SEARCH_PAGE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("ingester", T.StringType()),
    T.StructField("query_language", T.StringType()),
    T.StructField("query_year", T.IntegerType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# One repository document write in the ingest log.
REPO_WRITE = T.StructType([
    T.StructField("write_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("ingester", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    *[T.StructField(f, FIELD_TYPES[f]) for f in
      ["id", "name", "full_name", "owner", "html_url", "description", "language",
       "created_year", "year", "topics", "stars", "forks", "watchers",
       "open_issues", "size", "created_at", "updated_at", "collected_at"]],
])

# Result datasets, as the dashboard reads them.
LANG_YEAR_COUNTS = T.StructType([
    T.StructField("language", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("repo_count", T.LongType()),
    T.StructField("stars_sum", T.LongType()),
])

# An export file line as landed in a table.
SNAPSHOT_LINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# A repository owner (user or organization).
PROFILE = T.StructType([
    T.StructField("login", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("bio", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("followers", T.LongType()),
    T.StructField("following", T.LongType()),
    T.StructField("public_repos", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# One planned request cell of an ingester.
CRAWL_PLAN = T.StructType([
    T.StructField("plan_id", T.LongType()),
    T.StructField("ingester", T.StringType()),
    T.StructField("query_language", T.StringType()),
    T.StructField("query_year", T.IntegerType()),
    T.StructField("max_pages", T.IntegerType()),
    T.StructField("per_page", T.IntegerType()),
])

# One crawl of a cell that an ingest run started.
CRAWL_LOG = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("ingester", T.StringType()),
    T.StructField("query_language", T.StringType()),
    T.StructField("query_year", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("saved", T.LongType()),
])
