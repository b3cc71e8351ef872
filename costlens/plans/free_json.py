"""Reports on the free-form JSON in the logs: the sessions' environment in types, and an inventory of all fields."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.variants import json_type, json_value, other_fields, typed_field
from costlens.operators.checks import union_all

#: Free-form JSON columns by input table.
JSON_COLUMNS = {
    "sessions": ["client_environment"],
    "access_history": ["direct_objects_accessed", "base_objects_accessed", "objects_modified", "object_modified_by_ddl",
                       "policies_referenced"],
    "catalog_tags": ["allowed_values"],
}
VERSION = r"^[0-9]{1,9}(\.[0-9]{1,9})*$"


def session_environment_typed(sessions: DataFrame) -> DataFrame:
    """Each session's client environment as typed columns; what isn't a JSON object has none."""
    value = json_value("client_environment")
    one = sessions.dropDuplicates(["session_id"]).select("session_id", "user_name", "created_on", value.alias("value"))
    env = F.col("value")
    version = typed_field(env, "OS_VERSION", "string", "string")
    numbers = F.when(version.rlike(VERSION), F.split(version, r"\."))
    return (one.withColumn("is_valid", F.coalesce(json_type(env) == "object", F.lit(False)))
            .withColumn("value", F.when(F.col("is_valid"), env)).withColumn("version", numbers)
            .select("session_id", "user_name", "created_on", "is_valid",
                    typed_field(env, "APPLICATION", "string", "string").alias("application"),
                    typed_field(env, "OS", "string", "string").alias("os"),
                    F.get("version", F.lit(0)).cast("long").alias("os_major"), F.get("version", F.lit(1)).cast("long").alias("os_minor"),
                    other_fields(env, "APPLICATION", "OS", "OS_VERSION").alias("other_fields")))


def _not_json(name: str) -> None:
    raise ValueError(name)


def _fields(text: str) -> Iterator[tuple[str, str, object]]:
    """Path, type and value of a JSON text and of everything in it; nesting may be as deep as the parser allows."""
    try:
        waiting = [("$", json.loads(text, parse_constant=_not_json))]
    except (ValueError, RecursionError):
        yield "$", "malformed", text
        return
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            kind = "object"
            waiting += [(f"{path}.{key}", inner) for key, inner in value.items()]
        elif isinstance(value, list):
            kind = "array"
            waiting += [(f"{path}[]", inner) for inner in value]
        else:
            kind = {str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        yield path, kind, value


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch and column: how often each path has each type, in how many rows, and an example."""
    for batch in batches:
        found: dict[tuple[str, str, str], list] = {}
        for name, texts in zip(batch.schema.names, batch.columns):
            for row, text in enumerate(texts.to_pylist()):
                for path, kind, value in _fields(text) if text is not None else ():
                    counts = found.get((name, path, kind))
                    if counts is None:
                        example = value if kind == "malformed" else json.dumps(value)
                        counts = found[name, path, kind] = [0, 0, example, None]
                    counts[0] += 1
                    counts[1] += counts[3] != row
                    counts[3] = row
        # A key may hold half of a surrogate pair, which no text column can.
        rows = [(name, path.encode(errors="replace").decode(), kind, *counts[:3]) for (name, path, kind), counts in found.items()]
        names = ["column_name", "path", "json_type", "value_count", "row_count", "example"]
        types = [pa.string()] * 3 + [pa.int64()] * 2 + [pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


def json_field_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Every field of the tables' JSON columns with its types, how often and in how many rows it occurs, and an example.

    All columns of a table are read in one pass.  Fields lie at any depth, which
    built-in functions can't follow, so batches are tallied in Python; only the
    tallies are shuffled.  A column that a table lacks has no fields.
    """
    frames = []
    for name, table in tables.items():
        columns = [F.col(c).cast("string").alias(c) for c in JSON_COLUMNS[name] if c in table.columns]
        if columns:
            tallies = table.select(*columns).mapInArrow(
                _tally, "column_name string, path string, json_type string, value_count long, row_count long, example string")
            frames.append(tallies.withColumn("table_name", F.lit(name)))
    return union_all(frames).groupBy("table_name", "column_name", "path", "json_type").agg(
        F.sum("value_count").alias("value_count"), F.sum("row_count").alias("row_count"), F.min("example").alias("example"))
