"""Typed values from free-form JSON text, by Spark's variant type.

If an object repeats a key, the last value counts; Spark allows that only where
``spark.sql.variant.allowDuplicateKeys`` is true, so ``allow_repeated_keys`` sets it for the session.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from costlens.functions.columns import col

#: JSON types by how Spark calls the type of a variant.
JSON_TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def allow_repeated_keys(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_value(text: str | Column) -> Column:
    """The variant that a text stands for; NULL unless the text is one complete JSON value.

    Spark's parser stops after the first value.  Inside an array and inside an
    object a text can only be a single element if nothing follows its value.
    """
    text = col(text)
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    value = F.try_variant_get(alone, "$[0]", "variant")
    return F.when(field.isNotNull() & F.try_variant_get(alone, "$[1]", "variant").isNull(), value)


def json_type(value: Column) -> Column:
    """``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``; NULL where there is no value."""
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    known = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    return F.when(value.isNotNull(), F.coalesce(known[name], F.lit("number")))


def typed_field(value: Column, key: str, kind: str, to: str) -> Column:
    """Value of an object's key as the Spark type ``to``; NULL where it is absent or not of the JSON type ``kind``."""
    field = F.try_variant_get(value, f"$['{key}']", "variant")
    return F.when(json_type(field) == kind, F.try_variant_get(field, "$", to))


def other_fields(value: Column, *keys: str) -> Column:
    """JSON text of an object without the given keys."""
    fields = F.try_variant_get(value, "$", "map<string,variant>")
    return F.to_json(F.map_filter(fields, lambda k, _: ~k.isin(*keys)))
