"""Published result datasets.

A result dataset is a folder of newline-delimited JSON part files.  The
dashboard expects every column key on every line, so null values are
written out (Spark's JSON writer omits them by default) and NaN or infinite
numbers become null (the writer would otherwise emit the non-JSON token
``NaN``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.functions import json as J
from starlens.functions.numeric import finite_or_null
from starlens.session import path_exists


def dataset_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def json_ready(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in floating-point columns."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(finite_or_null(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_result(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as the dataset ``name`` under ``root``, replacing any
    earlier one; an empty result still creates the dataset folder."""
    path = dataset_path(root, name)
    json_ready(df).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return path


def scan_result(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Read a published dataset back.

    Reads the folder's ``part-*.json`` files, or its ``*.json`` files when
    there is no part file; blank and unparsable lines are skipped, and a
    missing folder gives an empty result rather than an error.
    """
    path = dataset_path(root, name)
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, path):
        return empty
    for pattern in ("part-*.json", "*.json"):
        if _has_files(spark, path, pattern):
            lines = spark.read.option("pathGlobFilter", pattern).text(path)
            break
    else:
        return empty
    objects = lines.where(J.is_object(J.parse(F.col("value"))))
    parsed = objects.select(F.from_json("value", schema).alias("r"))
    return parsed.select(*[F.col(f"r.{f.name}").alias(f.name) for f in schema.fields])


def _has_files(spark: SparkSession, path: str, pattern: str) -> bool:
    jvm = spark.sparkContext._jvm
    glob = jvm.org.apache.hadoop.fs.Path(f"{path}/{pattern}")
    fs = glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(glob)
    return found is not None and len(found) > 0
