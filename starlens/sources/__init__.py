"""Readers and writers: Parquet tables, NDJSON exports, search pages and
published result datasets."""
