"""Typed fields and the field inventory of free-form JSON. All JSON here is made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from costlens.functions.variants import allow_repeated_keys, json_type, json_value, other_fields
from costlens.plans.free_json import json_field_inventory, session_environment_typed
from tests.builders import table

WHOLE = ['{"a": 1}', "[]", '"x"', "1.5", "true", "null", ' {"a b.c": [1, {"d": null}]} ', '{"OS": 1, "OS": "2"}']
BROKEN = ["", "  ", "[1,2", "1 2", "1,2", '{"a":1} x', "1],[2", '1},{"v":2', "NaN", "{'a':1}", '{"a":01}', "[1,]"]


@pytest.fixture(autouse=True)
def repeated_keys(spark):
    allow_repeated_keys(spark)


def test_only_whole_values_parse(spark):
    texts = WHOLE + BROKEN + [None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string").withColumn("v", json_value("t"))
    got = [(r.kind, r.v) for r in df.orderBy("i").select(json_type(F.col("v")).alias("kind"), F.to_json("v").alias("v")).collect()]
    assert [k for k, _ in got] == ["object", "array", "string", "number", "boolean", "null", "object", "object"] + [None] * (len(BROKEN) + 1)
    assert [json.loads(v) for _, v in got[:len(WHOLE)]] == [json.loads(t) for t in WHOLE]


def test_other_fields_keep_their_values(spark):
    text = '{"OS": "x", "n": null, "list": [1.5, {"y": "ü", "OS": 2}], "t": true, "": -3}'
    row = spark.createDataFrame([(text,)], "t string").select(other_fields(json_value("t"), "OS", "absent").alias("o")).first()
    assert json.loads(row.o) == {k: v for k, v in json.loads(text).items() if k != "OS"}


def test_session_environment_in_types(spark):
    cases = {
        '{"APPLICATION": "JDBC", "OS": "Linux", "OS_VERSION": "10.2.3"}': (True, "JDBC", "Linux", 10, 2, {}),
        '{"APPLICATION": 5, "os": "Linux", "OS_VERSION": "11"}': (True, None, None, 11, None, {"os": "Linux"}),
        '{"OS_VERSION": "1234567890.1"}': (True, None, None, None, None, {}),
        '{"OS_VERSION": 10.2, "OS": "a", "OS": " b "}': (True, None, " b ", None, None, {}),
        '{"OS_VERSION": "10."}': (True, None, None, None, None, {}),
        '["APPLICATION"]': (False, None, None, None, None, None), '{"OS": "x"': (False, None, None, None, None, None),
        None: (False, None, None, None, None, None),
    }
    rows = [{"session_id": i, "client_environment": text} for i, text in enumerate(cases)]
    got = session_environment_typed(table(spark, "sessions", rows + rows)).orderBy("session_id").collect()
    assert [(*tuple(r)[3:8], json.loads(r.other_fields) if r.other_fields else None) for r in got] == list(cases.values())


def test_inventory_equals_a_walk_through_all_values(spark):
    def walk(path, value):
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        yield path, kind, value
        for step, inner in value.items() if isinstance(value, dict) else [(None, x) for x in value] if isinstance(value, list) else ():
            yield from walk(path + ("[]" if step is None else f".{step}"), inner)

    texts = WHOLE + BROKEN + [None, "[" * 50 + "]" * 50, '[{"k": 1}, {"k": "x"}, {"k": 2}]', '{"\\ud800": 1}'] + WHOLE
    want = {}
    for i, text in enumerate(texts):
        for path, kind, value in [] if text is None else [("$", "malformed", text)] if text in BROKEN else walk("$", json.loads(text)):
            values, rows = want.setdefault((path.replace("\ud800", "?"), kind), ([], set()))
            values.append(value)
            rows.add(i)
    tags = spark.createDataFrame([(t,) for t in texts], "allowed_values string")
    none = spark.createDataFrame([], "client_environment string")
    got = json_field_inventory({"catalog_tags": tags, "sessions": none}).collect()
    assert {(r.path, r.json_type): (r.value_count, r.row_count) for r in got} == {k: (len(v), len(rows)) for k, (v, rows) in want.items()}
    for r in got:
        assert (r.example if r.json_type == "malformed" else json.loads(r.example)) in want[r.path, r.json_type][0]
