"""Parsing of the JSON object lists in the access log.

The access log stores each list of touched objects as JSON text:
``[{"objectDomain": .., "objectId": .., "objectName": "DB.SCHEMA.NAME",
"columns": [{"columnName": ..}]}]``.  Parsing uses ``from_json`` with a schema
that names only the fields read, so the parser skips everything else; keys
match case-sensitively and malformed text parses to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OBJECT_NAME_ONLY = T.ArrayType(T.StructType([T.StructField("objectName", T.StringType())]))

OBJECT_WITH_COLUMNS = T.ArrayType(T.StructType([
    T.StructField("objectName", T.StringType()),
    T.StructField("columns", T.ArrayType(T.StructType([
        T.StructField("columnName", T.StringType()),
    ]))),
]))

#: Everything that names an object and its columns; numbers are read as decimals, whatever their notation.
OBJECT_WITH_IDS = T.ArrayType(T.StructType([
    T.StructField("objectDomain", T.StringType()),
    T.StructField("objectId", T.DecimalType(38, 0)),
    T.StructField("objectName", T.StringType()),
    T.StructField("columns", T.ArrayType(T.StructType([
        T.StructField("columnId", T.DecimalType(38, 0)),
        T.StructField("columnName", T.StringType()),
    ]))),
]))

_OPTS = {"mode": "PERMISSIVE"}


def parse_objects(c: str | Column, element: T.ArrayType = OBJECT_NAME_ONLY) -> Column:
    """Parse a JSON array of objects; anything but an array gives NULL.

    ``from_json`` alone would read a lone object as a one-element array, so
    the text must open with ``[``.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^\s*\["), F.from_json(c, element, _OPTS))


def flatten_objects(df: DataFrame, json_col: str, alias: str = "obj",
                    element: T.ArrayType = OBJECT_NAME_ONLY) -> DataFrame:
    """One row per array element; NULL, empty or malformed lists give no rows."""
    return df.withColumn(alias, F.explode(parse_objects(json_col, element)))


def object_names(c: str | Column) -> Column:
    """Array of the non-NULL objectName values of a JSON object list."""
    return F.filter(F.transform(parse_objects(c), lambda e: e["objectName"]),
                    lambda n: n.isNotNull())
