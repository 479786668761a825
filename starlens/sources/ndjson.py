"""Newline-delimited JSON exports of the repository table.

An export is a set of text files with one JSON object per line.  Exports
are dirty: blank lines, lines cut off mid-object, ``[]`` and ``null`` lines,
numbers written as text or fractions, tags given as a bare string, and
lines written twice by an exporter retry.  Every reader here works on a
DataFrame of lines (``file_name``, ``line_no``, ``line``), which
``read_export_lines`` builds from the files, so the same rules apply to
files on disk and to lines already landed in a table.

Each line is parsed once into a VARIANT and its fields are taken with an
explicit type check, never by schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions import json as J
from starlens.schemas import COMPACT_FIELDS, COMPACT_REPO

INTEGER_FIELDS = ["id", "stars", "forks", "watchers", "open_issues", "size"]
TEXT_FIELDS = ["name", "language", "description"]

BLANK = "blank"
UNPARSABLE = "unparsable"
NOT_OBJECT = "not_object"
NO_ID = "no_id"

# A blank line is empty or holds only spaces, tabs, carriage returns and
# line feeds.
_BLANK_PATTERN = "^[ \\t\\r\\n]*$"


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read NDJSON export files as ``(file_name, line_no, line)`` rows.

    Line numbers are 1-based within each file and are assigned without
    gathering a file into one task: every input split counts its lines, the
    split counts are prefix-summed per file over a table with one row per
    split, and each line adds its place within its split.
    """
    raw = (spark.read.text(path)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_seq"),
                   F.col("value").alias("line"))
           .checkpoint(eager=True))
    blocks = (raw.groupBy("file_name", "_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(
                  Window.partitionBy("file_name").orderBy("_block")
                  .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    return (raw.join(blocks, ["file_name", "_block"])
            .select("file_name",
                    (F.col("_before") + F.col("_seq") - F.col("_first") + F.lit(1)).alias("line_no"),
                    "line"))


def _parsed(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_v", J.parse(F.col("line")))


def line_reason(line: F.Column, v: F.Column) -> F.Column:
    """Why a line cannot become a repository row, or null when it can."""
    return (F.when(line.isNull() | line.rlike(_BLANK_PATTERN), F.lit(BLANK))
            .when(v.isNull(), F.lit(UNPARSABLE))
            .when(~J.is_object(v), F.lit(NOT_OBJECT))
            .when(J.exact_long(v, "id").isNull(), F.lit(NO_ID)))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """The lines that cannot become repository rows, with the reason:
    ``blank``, ``unparsable`` (not valid JSON), ``not_object`` (valid JSON
    but not an object) or ``no_id`` (id absent, null or not an integer)."""
    return (_parsed(lines).withColumn("reason", line_reason(F.col("line"), F.col("_v")))
            .where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason"))


def scan_repos(lines: DataFrame) -> DataFrame:
    """Strict typed read: one row per non-blank line.

    A field keeps its value only when the JSON value has the declared type
    (an integer for numeric fields, a string for text, an array of strings
    or nulls for ``topics``), else null; quoted numbers and fractions give
    null.  A line that is cut off or is not an object gives a row of nulls.
    Repeated lines give repeated rows.
    """
    v = F.col("_v")
    obj = F.when(J.is_object(v), v)

    def typed(name: str) -> F.Column:
        if name == "created_year":
            return J.exact_int(obj, name)
        if name in INTEGER_FIELDS:
            return J.exact_long(obj, name)
        if name == "topics":
            return J.exact_string_array(obj, name)
        return J.exact_string(obj, name)

    return (_parsed(lines).where(~F.coalesce(F.col("line").rlike(_BLANK_PATTERN), F.lit(True)))
            .select(*[typed(f).cast(COMPACT_REPO[f].dataType).alias(f) for f in COMPACT_FIELDS]))


# A JSON number after a "stars" key, as spelled in the line.
_STARS_NUMBER = '"stars"\\s*:\\s*(-?[0-9]+(?:\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'


def _stars_as_written(line: F.Column, v: F.Column) -> F.Column:
    """``stars`` as text: a number exactly as spelled in the line, a string
    as its content, other values as JSON text.

    The parsed value decides the type; the spelling is a ``"stars": <number>`` in
    the line that reads back as the same number.  If there are several, the one
    at the top level of the object counts."""
    parsed = J.any_as_text(v, "stars")
    t = J.json_type(v, "stars")
    numeric = (t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE")
    value = F.try_variant_get(v, "$.stars", "double")
    spellings = F.array_distinct(F.filter(F.regexp_extract_all(line, F.lit(_STARS_NUMBER), 1),
                                          lambda s: s.try_cast("double") == value))
    spelled = F.when(F.size(spellings) > 1, _top_level_stars(line)).otherwise(F.try_element_at(spellings, F.lit(1)))
    return F.when(numeric & spelled.isNotNull(), spelled).otherwise(parsed)


# Strings, brackets, colons and other values of a JSON text.
_JSON_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[{}\[\]:]|[^\s{}\[\]:,"]+'


def _top_level_stars(line: F.Column) -> F.Column:
    """The last token that follows ``"stars":`` inside no inner object or array."""
    text = F.lit(None).cast("string")
    start = F.struct(F.lit(0).alias("depth"), text.alias("before"), text.alias("last"), text.alias("found"))

    def step(state: F.Column, token: F.Column) -> F.Column:
        here = (state["depth"] == 1) & (state["last"] == ":") & (state["before"] == '"stars"')
        depth = state["depth"] + token.isin("{", "[").cast("int") - token.isin("}", "]").cast("int")
        return F.struct(depth.alias("depth"), state["last"].alias("before"), token.alias("last"),
                        F.when(here, token).otherwise(state["found"]).alias("found"))

    return F.aggregate(F.regexp_extract_all(line, F.lit(_JSON_TOKEN), F.lit(0)), start, step, lambda s: s["found"])


def scan_repos_tolerant(lines: DataFrame) -> DataFrame:
    """Lenient read: one row per line that is a JSON object; other lines
    are skipped.  ``stars`` is kept as text (numbers as written, strings as
    their content, other values as JSON text); the other numeric fields
    take an integer or null; ``topics`` takes any array, elements as text."""
    v = F.col("_v")

    def typed(name: str) -> F.Column:
        if name == "stars":
            return _stars_as_written(F.col("line"), v)
        if name == "created_year":
            return J.exact_int(v, name)
        if name in INTEGER_FIELDS:
            return J.exact_long(v, name)
        if name == "topics":
            return J.array_as_text(v, name)
        return J.exact_string(v, name)

    return (_parsed(lines).where(J.is_object(v))
            .select(*[typed(f).alias(f) for f in COMPACT_FIELDS]))


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every line's file_name and line_no with its typed fields, or with the
    ``reason`` why it has none (see ``malformed_lines``).

    Numeric fields take an integer or a quoted integer; fractions are truncated
    toward zero; other values give null.
    """
    v = F.when(F.col("reason").isNull(), F.col("_v"))

    def typed(name: str) -> F.Column:
        if name == "id":
            return J.exact_long(v, name)
        if name == "created_year":
            return J.lenient_int(v, name)
        if name in INTEGER_FIELDS:
            return J.lenient_long(v, name)
        if name == "topics":
            return J.array_as_text(v, name)
        return J.exact_string(v, name)

    return (_parsed(lines).withColumn("reason", line_reason(F.col("line"), F.col("_v")))
            .select("file_name", "line_no", "reason", *[typed(f).alias(f) for f in COMPACT_FIELDS]))


def first_per_id(typed: DataFrame) -> DataFrame:
    """The repository table from typed lines: of those with the same id, the first
    by (file_name, line_no)."""
    fields = [f for f in COMPACT_FIELDS if f != "id"]
    first = F.min_by(F.struct(*fields), F.struct("file_name", "line_no"))
    return (typed.where(F.col("reason").isNull()).groupBy("id").agg(first.alias("_row"))
            .select("id", *[F.col(f"_row.{f}").alias(f) for f in fields]))


def snapshot_load(lines: DataFrame) -> DataFrame:
    """The typed repository table from an export: one row per id."""
    return first_per_id(typed_lines(lines))


def export_lines(repos: DataFrame) -> DataFrame:
    """Each repository as one compact JSON object line; null values are
    written as null, never omitted, and line breaks inside text are
    escaped."""
    body = F.to_json(F.struct(*[F.col(f) for f in COMPACT_FIELDS]), {"ignoreNullFields": "false"})
    return repos.select("id", body.alias("line"))


def write_export(repos: DataFrame, path: str) -> None:
    """Write the compact export as text part files, replacing an earlier
    export at ``path``."""
    export_lines(repos).select("line").write.mode("overwrite").text(path)


# Reference SQL (DuckDB) over the landed export lines.
_BLANK_SQL = "trim(line, ' ' || chr(9) || chr(13) || chr(10)) = ''"
_OBJ_SQL = "(json_valid(line) AND json_type(line) = 'OBJECT')"


def _sql_exact(field: str, kind: str) -> str:
    t = f"json_type(line, '$.{field}')"
    if kind == "long":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(line, '$.{field}') AS BIGINT) END"
    if kind == "int":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(line, '$.{field}') AS INTEGER) END"
    if kind == "text":
        return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(line, '$.{field}') END"
    if kind == "tags":
        return (f"CASE WHEN {t} = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(line, '$.{field}[*]'), "
                f"lambda e: json_type(e) NOT IN ('VARCHAR', 'NULL'))), false) "
                f"THEN json_extract_string(line, '$.{field}[*]') END")
    if kind == "any_tags":
        return f"CASE WHEN {t} = 'ARRAY' THEN json_extract_string(line, '$.{field}[*]') END"
    if kind == "lenient_long":
        return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(line, '$.{field}') AS BIGINT) "
                f"WHEN {t} = 'VARCHAR' THEN TRY_CAST(json_extract_string(line, '$.{field}') AS BIGINT) "
                f"WHEN {t} = 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract(line, '$.{field}') AS DOUBLE)) AS BIGINT) END")
    if kind == "lenient_int":
        return f"TRY_CAST({_sql_exact(field, 'lenient_long')} AS INTEGER)"
    if kind == "stars_text":
        return (f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(line, '$.{field}') "
                f"WHEN {t} IS NULL OR {t} = 'NULL' THEN NULL ELSE CAST(json_extract(line, '$.{field}') AS VARCHAR) END")
    raise ValueError(kind)


def _sql_fields(kinds: dict[str, str]) -> str:
    return ",\n       ".join(f"{_sql_exact(f, kinds[f])} AS {f}" for f in COMPACT_FIELDS)


_STRICT_KINDS = {f: ("int" if f == "created_year" else "long" if f in INTEGER_FIELDS
                     else "tags" if f == "topics" else "text") for f in COMPACT_FIELDS}
_TOLERANT_KINDS = {**_STRICT_KINDS, "topics": "any_tags", "stars": "stars_text"}
_LOAD_KINDS = {f: ("long" if f == "id" else "lenient_int" if f == "created_year"
                   else "lenient_long" if f in INTEGER_FIELDS else "any_tags" if f == "topics" else "text")
               for f in COMPACT_FIELDS}

SCAN_REPOS_SQL = f"""
SELECT {_sql_fields({f: k for f, k in _STRICT_KINDS.items()})}
FROM (SELECT CASE WHEN {_OBJ_SQL} THEN line END AS line FROM snapshot_lines WHERE NOT ({_BLANK_SQL})) l
"""

SCAN_REPOS_TOLERANT_SQL = f"""
SELECT {_sql_fields(_TOLERANT_KINDS)}
FROM snapshot_lines WHERE NOT ({_BLANK_SQL}) AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
"""

MALFORMED_LINES_SQL = f"""
SELECT file_name, line_no, reason FROM (
  SELECT file_name, line_no,
         CASE WHEN {_BLANK_SQL} THEN 'blank'
              WHEN NOT json_valid(line) THEN 'unparsable'
              WHEN json_type(line) <> 'OBJECT' THEN 'not_object'
              WHEN coalesce(json_type(line, '$.id') NOT IN ('BIGINT', 'UBIGINT'), true) THEN 'no_id' END AS reason
  FROM snapshot_lines) r
WHERE reason IS NOT NULL
"""

SNAPSHOT_LOAD_SQL = f"""
SELECT {", ".join(COMPACT_FIELDS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_name, line_no) AS rn
  FROM (SELECT file_name, line_no, {_sql_fields(_LOAD_KINDS)}
        FROM snapshot_lines
        WHERE NOT ({_BLANK_SQL}) AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT'
                                          AND json_type(line, '$.id') IN ('BIGINT', 'UBIGINT') ELSE false END) u) r
WHERE rn = 1
"""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """NDJSON files as ``(file_name, line)`` rows, without line numbers (no
    extra pass); enough for the scans, which do not need them."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"),
                                        F.col("value").alias("line"))


def scan_repos_files(spark: SparkSession, path: str) -> DataFrame:
    """``scan_repos`` over NDJSON files on disk."""
    return scan_repos(read_lines(spark, path))


def scan_repos_tolerant_files(spark: SparkSession, path: str) -> DataFrame:
    """``scan_repos_tolerant`` over NDJSON files on disk."""
    return scan_repos_tolerant(read_lines(spark, path))


def load_export_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The typed table and the quarantined lines of NDJSON files on disk."""
    lines = read_export_lines(spark, path)
    return snapshot_load(lines), malformed_lines(lines)
