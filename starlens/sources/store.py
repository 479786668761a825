"""Writing tables to new locations.

Jobs that rebuild a table (upserts, ingests) write the result to a new
folder and never over the folder they read: Spark reads lazily, so
overwriting an input while it is still being read would lose rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starlens.session import same_or_inside


def write_new_table(df: DataFrame, path: str, inputs: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and read it back.

    Fails when ``path`` already exists or lies inside (or is) an input.
    """
    for source in inputs:
        if same_or_inside(path, source) or same_or_inside(source, path):
            raise ValueError(f"refusing to write {path!r} over its input {source!r}")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
