"""Keyed upserts: apply change records to a repository table by id.

Spark has no MERGE into plain Parquet, and none is needed: the table and the
changes are unioned, each row tagged with its position in the apply order,
and one grouped aggregate per id picks every field group's last writer with
``max_by``.  That is a single shuffle by id with map-side combining, so a
repository written a million times costs no more than one written once, and
the result depends only on the order key, never on arrival order.  Running
the merge again with the same changes yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.schemas import COMPACT_FIELDS, EXTENDED_FIELDS, FIELD_TYPES, MERGED_FIELDS

FETCHER = "fetcher"
COLLECTOR = "collector"

# Which fields each kind of write sets.  A set field takes the write's value
# even when it is null; every other field keeps its previous value.
SHARED_FIELDS = [f for f in COMPACT_FIELDS if f in EXTENDED_FIELDS and f != "id"]
COMPACT_ONLY_FIELDS = [f for f in COMPACT_FIELDS if f not in EXTENDED_FIELDS]
EXTENDED_ONLY_FIELDS = [f for f in EXTENDED_FIELDS if f not in COMPACT_FIELDS]


def _typed(name: str) -> F.Column:
    return F.col(name).cast(FIELD_TYPES[name]).alias(name)


def _null(name: str) -> F.Column:
    return F.lit(None).cast(FIELD_TYPES[name]).alias(name)


def upsert_writes(table: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply the write log to a repository table keyed by ``id``.

    ``table`` holds compact or merged rows (fields it lacks are null).  Writes with a
    null id are dropped; replayed copies are harmless because the same row
    wins twice; writes apply in ``(written_at, write_id)`` order.  A fetcher
    write sets the compact fields, a collector write the extended ones; fields
    that no write sets keep the table's value.
    """
    def rows(df: DataFrame, rank: int, kind: str | None, with_time: bool) -> DataFrame:
        cols = [(_typed(f) if f in df.columns else _null(f)) for f in MERGED_FIELDS]
        order = F.struct(F.lit(rank).alias("rank"),
                         (F.col("written_at") if with_time else F.lit(None).cast("timestamp")).alias("at"),
                         (F.col("write_id") if with_time else F.lit(None).cast("bigint")).alias("seq"))
        kind_col = F.col("ingester") if kind is None else F.lit(kind)
        return df.select(*cols, kind_col.alias("_kind"), order.alias("_order"))

    base = rows(table, 0, "table", with_time=False)
    changes = rows(writes.where(F.col("id").isNotNull()
                                & F.col("ingester").isin(FETCHER, COLLECTOR)), 1, None, with_time=True)
    order = F.col("_order")
    sets_compact = F.col("_kind") != F.lit(COLLECTOR)
    sets_extended = F.col("_kind") != F.lit(FETCHER)
    merged = base.unionByName(changes).groupBy("id").agg(
        F.max_by(F.struct(*SHARED_FIELDS), order).alias("_shared"),
        F.max_by(F.struct(*COMPACT_ONLY_FIELDS), F.when(sets_compact, order)).alias("_compact"),
        F.max_by(F.struct(*EXTENDED_ONLY_FIELDS), F.when(sets_extended, order)).alias("_extended"))
    picked = {f: F.col(f"_shared.{f}") for f in SHARED_FIELDS}
    picked.update({f: F.col(f"_compact.{f}") for f in COMPACT_ONLY_FIELDS})
    picked.update({f: F.col(f"_extended.{f}") for f in EXTENDED_ONLY_FIELDS})
    picked["id"] = F.col("id")
    return merged.select(*[picked[f].alias(f) for f in MERGED_FIELDS])


def replace_by_key(table: DataFrame, records: DataFrame, order: list[str],
                   fields: list[str], key: str = "id") -> DataFrame:
    """Upsert whole records: the last record per key (by ``order``) replaces
    every field of that key's row; keys without records keep their row."""
    cols = [F.col(f).cast(FIELD_TYPES.get(f, table.schema[f].dataType)).alias(f) for f in fields]
    none = [F.lit(None).cast(records.schema[c].dataType).alias(c) for c in order]
    base = table.select(*cols, F.struct(F.lit(0).alias("_rank"), *none).alias("_order"))
    news = records.where(F.col(key).isNotNull()).select(
        *cols, F.struct(F.lit(1).alias("_rank"), *[F.col(c) for c in order]).alias("_order"))
    latest = base.unionByName(news).groupBy(key).agg(
        F.max_by(F.struct(*[f for f in fields if f != key]), "_order").alias("_row"))
    return latest.select(*[F.col(key) if f == key else F.col(f"_row.{f}").alias(f) for f in fields])


# Reference SQL (DuckDB): the write log merged into the snapshot.
_W = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY write_id) AS _k FROM repo_writes
        WHERE id IS NOT NULL AND ingester IN ('fetcher', 'collector')) d WHERE _k = 1)"""


def _latest(kind: str) -> str:
    return f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id
            ORDER BY written_at DESC, write_id DESC) AS _rn FROM {_W} w WHERE ingester = '{kind}') r
        WHERE _rn = 1)"""


def _pick(field: str) -> str:
    if field == "id":
        return "ids.id AS id"
    if field in COMPACT_ONLY_FIELDS:
        return f"CASE WHEN f.id IS NOT NULL THEN f.{field} ELSE s.{field} END AS {field}"
    if field in EXTENDED_ONLY_FIELDS:
        return f"c.{field} AS {field}"
    later_c = ("c.id IS NOT NULL AND (f.id IS NULL OR c.written_at > f.written_at OR "
               "(c.written_at = f.written_at AND c.write_id > f.write_id))")
    return (f"CASE WHEN {later_c} THEN c.{field} WHEN f.id IS NOT NULL THEN f.{field} "
            f"ELSE s.{field} END AS {field}")


UPSERT_REPOS_SQL = f"""
SELECT {', '.join(_pick(f) for f in MERGED_FIELDS)}
FROM (SELECT id FROM repo_snapshot UNION SELECT id FROM {_W} w) ids
LEFT JOIN repo_snapshot s ON s.id = ids.id
LEFT JOIN {_latest('fetcher')} f ON f.id = ids.id
LEFT JOIN {_latest('collector')} c ON c.id = ids.id
"""
