"""JSON field access on VARIANT values.

Landed documents are parsed once into Spark's binary VARIANT type.  Unlike
``from_json`` with a struct schema, a VARIANT keeps an absent key apart from
an explicit JSON null, which the record defaults need ("absent takes the
default, explicit null stays null"), and it lets a reader check a value's JSON
type instead of coercing it.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_END = "~end~"


def parse(text: Column) -> Column:
    """Parse JSON text to a VARIANT; null when the text is not valid JSON.

    Spark's parser stops after the first value.  So the text is parsed as the first
    of two array elements: anything after its value breaks the array or moves the
    second element.  Of a repeated key the last value counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    whole = (F.try_variant_get(both, "$[1]", "string") == _END) & F.try_variant_get(both, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


def is_object(v: Column) -> Column:
    """True when the VARIANT holds a JSON object (false for null input)."""
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def field(v: Column, key: str) -> Column:
    """The VARIANT at ``$.key``; SQL null when the key is absent."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def is_absent(v: Column, key: str) -> Column:
    """True when the object has no such key (or is not an object)."""
    return field(v, key).isNull()


def is_json_null(v: Column, key: str) -> Column:
    """True when the key is present and holds JSON null."""
    return F.coalesce(F.is_variant_null(field(v, key)), F.lit(False))


def json_type(v: Column, key: str) -> Column:
    """The JSON type of a field as Spark names it (BIGINT, STRING, ...)."""
    return F.schema_of_variant(field(v, key))


def exact_long(v: Column, key: str) -> Column:
    """The field as a bigint when it is a JSON integer, else null."""
    return F.when(json_type(v, key) == "BIGINT", F.try_variant_get(v, f"$.{key}", "bigint"))


def exact_int(v: Column, key: str) -> Column:
    """The field as an int when it is a JSON integer in int range, else null."""
    return F.when(json_type(v, key) == "BIGINT", F.try_variant_get(v, f"$.{key}", "int"))


def exact_string(v: Column, key: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(json_type(v, key) == "STRING", F.try_variant_get(v, f"$.{key}", "string"))


def exact_string_array(v: Column, key: str) -> Column:
    """The field when it is an array of strings and nulls, else null."""
    t = json_type(v, key)
    ok = t.isin("ARRAY<STRING>", "ARRAY<VOID>")
    return F.when(ok, F.try_variant_get(v, f"$.{key}", "array<string>"))


def lenient_long(v: Column, key: str) -> Column:
    """An integer, or a quoted integer, as a bigint; a fraction truncated
    toward zero; any other text, boolean, array or object gives null."""
    t = json_type(v, key)
    whole = F.try_variant_get(v, f"$.{key}", "bigint")
    digits = F.substring_index(F.try_variant_get(v, f"$.{key}", "string"), ".", 1)
    return (F.when(t == "BIGINT", whole)
            .when(t == "STRING", F.try_variant_get(v, f"$.{key}", "string").try_cast("bigint"))
            .when(t.startswith("DECIMAL"), digits.try_cast("bigint"))
            .when(t.isin("DOUBLE", "FLOAT"), F.try_variant_get(v, f"$.{key}", "double").try_cast("bigint")))


def lenient_int(v: Column, key: str) -> Column:
    """``lenient_long`` narrowed to int; out-of-range values give null."""
    return lenient_long(v, key).try_cast("int")


def any_as_text(v: Column, key: str) -> Column:
    """Strings as their content, other JSON values as their JSON text,
    null when the key is absent or holds null."""
    t = json_type(v, key)
    return (F.when(t == "STRING", F.try_variant_get(v, f"$.{key}", "string"))
            .when(is_json_null(v, key), F.lit(None).cast("string"))
            .otherwise(F.to_json(field(v, key))))


def array_as_text(v: Column, key: str) -> Column:
    """A JSON array with each element as text (strings as their content,
    other values as JSON text, nulls kept); null when the field is not an
    array."""
    t = json_type(v, key)
    elems = F.try_variant_get(v, f"$.{key}", "array<variant>")
    as_text = F.transform(elems, lambda e: F.when(F.is_variant_null(e), F.lit(None).cast("string"))
                          .when(F.schema_of_variant(e) == "STRING", F.try_variant_get(e, "$", "string"))
                          .otherwise(F.to_json(e)))
    return F.when(t.startswith("ARRAY"), as_text)


def with_default(v: Column, key: str, value: Column, default) -> Column:
    """``value`` when the key is present (even as JSON null), ``default`` when
    the key is absent."""
    return F.when(is_absent(v, key), F.lit(default)).otherwise(value)


def long_or_default(v: Column, key: str, default: int = 0) -> Column:
    """A count field: absent gives ``default``, JSON null stays null."""
    return with_default(v, key, F.try_variant_get(v, f"$.{key}", "bigint"), default).cast("bigint")


def string_or_default(v: Column, key: str, default: str | None = None) -> Column:
    """A text field: absent gives ``default``, JSON null stays null."""
    return with_default(v, key, F.try_variant_get(v, f"$.{key}", "string"), default).cast("string")


def tags_or_empty(v: Column, key: str = "topics") -> Column:
    """A tag list: absent gives ``[]``, JSON null stays null."""
    return F.when(is_absent(v, key), F.array().cast("array<string>")).otherwise(
        F.try_variant_get(v, f"$.{key}", "array<string>"))
