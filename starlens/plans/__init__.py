"""Multi-step jobs: ordered dashboard views, publishing and ingest, plus the
``(spark, root)`` entry points that run each query over the tables under a
root folder."""
