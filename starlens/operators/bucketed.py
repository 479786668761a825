"""A stored repository table that each ingest run updates in place.

The table is laid out in buckets by a hash of the id.  A run reads and rewrites only
the buckets that hold ids it writes.  Several runs can be applied at once: each bucket
that they touch is read and written once, however many they are, with a row for every
state that a run gave to a repository.  Each such row says for which versions of the table
it holds, so the table can be read as it was after each of the runs.

Beside the data, every update leaves a small list that says in which folder each bucket
now lies and how many rows it has.  The newest whole list is the table: an update that
fails half way leaves nothing but unused files, and readers of the list before keep a
whole table.  Folders that no list in use names can be removed by whatever looks
after the storage.

Every row keeps the time and number of the writes that its fields come from, so runs
give the same table in whatever order they arrive, and applying one again changes
nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.operators.merge import COLLECTOR, COMPACT_ONLY_FIELDS, EXTENDED_ONLY_FIELDS, FETCHER, SHARED_FIELDS
from starlens.schemas import FIELD_TYPES, MERGED_FIELDS
from starlens.session import child_names, path_exists

BUCKETS = 64
GROUPS = {"_shared": SHARED_FIELDS, "_compact": COMPACT_ONLY_FIELDS, "_extended": EXTENDED_ONLY_FIELDS}
ORDER = T.StructType([T.StructField("written_at", T.TimestampType()), T.StructField("write_id", T.LongType())])
STORED = T.StructType([*(T.StructField(f, FIELD_TYPES[f]) for f in MERGED_FIELDS),
                       *(T.StructField(g, ORDER) for g in GROUPS), T.StructField("_since", T.LongType()),
                       T.StructField("_until", T.LongType()), T.StructField("_change", T.StringType())])
LISTED = "bucket int, folder string, rows bigint, buckets int"
CHANGES = ["inserted", "updated", "confirmed", "unchanged"]  # confirmed: a later write brought the same values
SUMMARY = "run_id bigint, inserted bigint, updated bigint, unchanged bigint, table_rows bigint"


def create(table: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Store a repository table (one row per id) in a new folder.

    Pick so many buckets that one holds some 100 MB; their number stays.
    """
    if path_exists(table.sparkSession, path):
        raise ValueError(f"{path!r} exists already")
    oldest = F.struct(F.lit(None).cast("timestamp").alias("written_at"), F.lit(None).cast("bigint").alias("write_id"))
    rows = table.select(*((F.col(f) if f in table.columns else F.lit(None)).cast(FIELD_TYPES[f]).alias(f) for f in MERGED_FIELDS),
                        *(oldest.alias(g) for g in GROUPS), F.lit(0).cast("bigint").alias("_since"), F.lit(None).cast("bigint").alias("_until"),
                        F.lit("kept").alias("_change"))
    folder, counts = _write(_dealt(rows, buckets), path)
    _list(table.sparkSession, path, 0, [(b, folder, c["rows"], buckets) for b, c in counts.items()] or [(0, None, 0, buckets)])


def current(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The table as the last run left it, or an earlier version of it.

    A new table has version 0, and each run makes the next one, unless neither it nor any
    run applied with it changed the table.
    """
    _, listed = _newest(spark, path, version)
    holds = "_until is null" if version is None else f"_since <= {version} and (_until is null or _until > {version})"
    return _read(spark, path, listed).where(holds).select(*MERGED_FIELDS)


def apply_run(writes: DataFrame, path: str) -> dict[str, int]:
    """Apply a run's writes to the table and say what they did to it.

    Each field takes the value of its latest write by written_at, then write_id, null
    included.  Writes without an id are left out and replayed ones change nothing.
    Of the distinct ids written, ``inserted`` were new, ``updated`` have another row
    now, ``unchanged`` have the same; ``table_rows`` counts the rows of the table.
    """
    return _apply(writes.withColumn("_run", F.lit(1)), 1, path)[0]


def apply_runs(writes: DataFrame, path: str) -> DataFrame:
    """Apply the runs of a write log one after another, by their smallest write_id; one
    row per run with what it did."""
    spark, named = writes.sparkSession, writes.where("id is not null")
    runs = [r.run_id for r in named.groupBy("run_id").agg(F.min("write_id").alias("first")).orderBy("first").collect()]
    if not runs:
        return spark.createDataFrame([], SUMMARY)
    numbers = spark.createDataFrame([(run, i) for i, run in enumerate(runs, 1)], "run_id bigint, _run bigint")
    done = _apply(named.join(F.broadcast(numbers), "run_id"), len(runs), path)
    return spark.createDataFrame([(run, *(d[c] for c in ("inserted", "updated", "unchanged", "table_rows"))) for run, d in zip(runs, done, strict=True)], SUMMARY)


def _apply(writes: DataFrame, runs: int, path: str) -> list[dict[str, int]]:
    """Apply runs, numbered from 1 in _run, in one pass over the buckets that they touch."""
    spark = writes.sparkSession
    version, listed = _newest(spark, path)
    buckets = next(iter(listed.values()))["buckets"]
    touched = {r[0] for r in writes.where("id is not null").select(_bucket(buckets)).distinct().collect()}
    done = {}
    if touched:
        old = _read(spark, path, {b: listed[b] for b in touched if b in listed}).where("_until is null").drop("_until", "_change")
        news = _latest(_as_rows(writes, version), "id", "_since")
        folder, counts = _write(_states(_dealt(old.unionByName(news), buckets), version), path)
        moved = {b: found for b, found in counts.items() if found["inserted"] or found["updated"] or found["confirmed"]}
        listed |= {b: {"folder": folder, "rows": found["rows"], "buckets": buckets} for b, found in moved.items()}  # others stay where they are
        done = {r["_since"] - version: r for r in _counts(_written(spark, path, folder).where(F.col("_since") > version), "_since")}
        if moved:
            _list(spark, path, version + runs, [(b, x["folder"], x["rows"], buckets) for b, x in listed.items()])
    rows, summaries = sum(x["rows"] for x in listed.values()), []
    for run in range(runs, 0, -1):
        found = done.get(run, dict.fromkeys(CHANGES, 0))
        summaries.append({"inserted": found["inserted"], "updated": found["updated"], "unchanged": found["confirmed"] + found["unchanged"], "table_rows": rows})
        rows -= found["inserted"]
    return summaries[::-1]


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")


def _dealt(rows: DataFrame, buckets: int) -> DataFrame:
    """Rows with their bucket, each bucket in one task: it is merged and written there."""
    return rows.withColumn("_bucket", _bucket(buckets)).repartition("_bucket")


def _as_rows(writes: DataFrame, version: int) -> DataFrame:
    """Writes in the stored form; a group of fields that a write doesn't set has no order."""
    order = F.struct("written_at", "write_id")
    sets = {"_shared": F.lit(True), "_compact": F.col("ingester") == FETCHER, "_extended": F.col("ingester") == COLLECTOR}
    return writes.where(F.col("id").isNotNull() & F.col("ingester").isin(FETCHER, COLLECTOR)).select(
        *(F.col(f).cast(FIELD_TYPES[f]).alias(f) for f in MERGED_FIELDS), *(F.when(sets[g], order).alias(g) for g in GROUPS),
        (F.col("_run") + version).cast("bigint").alias("_since"))


def _last_writes() -> list[tuple[str, Column]]:
    """Each group of fields, with its order, from the latest write among some rows."""
    return [(g, F.max_by(F.struct(*fields, F.col(g).alias("_order")), g)) for g, fields in GROUPS.items()]


def _fields() -> list[Column]:
    fields = {f: F.col(f"{g}.{f}").alias(f) for g, names in GROUPS.items() for f in names}
    return [*(fields.get(f, F.col(f)) for f in MERGED_FIELDS), *(F.col(f"{g}._order").alias(g) for g in GROUPS)]


def _latest(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per key with each group of fields from its latest write."""
    return rows.groupBy(*keys).agg(*(last.alias(g) for g, last in _last_writes())).select(*(k for k in keys if k != "id"), *_fields())


def _states(rows: DataFrame, version: int) -> DataFrame:
    """Every id's row as it was stored and after each run that writes it; _change says what
    the run did to it."""
    runs = Window.partitionBy("_bucket", "id").orderBy("_since")
    so_far = runs.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = (_latest(rows, "_bucket", "id", "_since").select("_bucket", "id", "_since", *(last.over(so_far).alias(g) for g, last in _last_writes()))
             .select("_bucket", "_since", *_fields()))
    row, orders = F.struct(*MERGED_FIELDS), F.struct(*GROUPS)
    seen = after.select("*", F.lead("_since").over(runs).alias("_until"), F.lag(row).over(runs).alias("_before"), F.lag(orders).over(runs).alias("_orders"))
    change = (F.when(F.col("_since") <= version, "kept").when(F.col("_before").isNull(), "inserted").when(~row.eqNullSafe(F.col("_before")), "updated")
              .when(~orders.eqNullSafe(F.col("_orders")), "confirmed").otherwise("unchanged"))
    return seen.select("_bucket", *MERGED_FIELDS, *GROUPS, "_since", "_until", change.alias("_change"))


def _write(rows: DataFrame, path: str) -> tuple[str, dict[int, dict]]:
    """Write rows to a new folder, one part a bucket; its name and each bucket's counts."""
    folder = f"data-{uuid.uuid4().hex}"
    rows.write.partitionBy("_bucket").parquet(f"{path}/{folder}")
    return folder, {r["_bucket"]: r for r in _counts(_written(rows.sparkSession, path, folder), "_bucket")}


def _written(spark: SparkSession, path: str, folder: str) -> DataFrame:
    return spark.read.schema(T.StructType([*STORED, T.StructField("_bucket", T.IntegerType())])).parquet(f"{path}/{folder}")


def _counts(written: DataFrame, key: str) -> list[dict]:
    """By a key, the rows that the table now has and how many were changed in which way."""
    changes = (F.count(F.when(F.col("_change") == c, 1)).alias(c) for c in CHANGES)
    return [r.asDict() for r in written.groupBy(key).agg(F.count(F.when(F.col("_until").isNull(), 1)).alias("rows"), *changes).collect()]


def _read(spark: SparkSession, path: str, listed: dict[int, dict]) -> DataFrame:
    parts = [f"{path}/{x['folder']}/_bucket={b}" for b, x in listed.items() if x["folder"]]
    return spark.read.schema(STORED).parquet(*parts) if parts else spark.createDataFrame([], STORED)


def _list(spark: SparkSession, path: str, version: int, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, LISTED).coalesce(1).write.parquet(f"{path}/list-{version:08d}-{uuid.uuid4().hex}")


def _newest(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, dict[int, dict]]:
    """The version and buckets of the newest list that was written whole, or of the first
    one that has a version."""
    names = sorted((n for n in child_names(spark, path) if n.startswith("list-")), reverse=True)
    if version is not None:
        names = [n for n in reversed(names) if int(n.split("-")[1]) >= version]
    for name in names:
        if path_exists(spark, f"{path}/{name}/_SUCCESS"):
            return int(name.split("-")[1]), {r.bucket: r.asDict() for r in spark.read.schema(LISTED).parquet(f"{path}/{name}").collect()}
    raise ValueError(f"there is no table in {path!r}" if version is None else f"the table in {path!r} has no version {version}")
