"""Edge cases of interval slicing, JSON object lists, keys and defaults."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from costlens.functions import columns as C
from costlens.functions.json import object_names
from costlens.operators.intervals import hour_slices, share_of_group
from costlens.plans.staging import accessed_objects
from tests.builders import table, ts


def _slices(spark, start, end):
    df = spark.createDataFrame([(ts(start), ts(end))], "s timestamp, e timestamp")
    return [(r["hour_start"], r["slice_ms"]) for r in hour_slices(df, "s", "e").orderBy("hour_start").collect()]


def test_interval_edges(spark):
    assert _slices(spark, "2024-01-01 10:30:00", "2024-01-01 11:00:00") == [(ts("2024-01-01 10:00:00"), 1_800_000)]
    assert _slices(spark, "2024-01-01 11:00:00", "2024-01-01 11:00:00") == []
    assert _slices(spark, "2024-01-01 10:30:00", "2024-01-01 10:30:00") == [(ts("2024-01-01 10:00:00"), 0)]
    assert _slices(spark, "2024-01-01 23:30:00", "2024-01-02 00:15:00") == [
        (ts("2024-01-01 23:00:00"), 1_800_000), (ts("2024-01-02 00:00:00"), 900_000)]
    # Waiting longer than the statement: one slice floored at 0, or none at all.
    assert _slices(spark, "2024-01-01 10:40:00", "2024-01-01 10:20:00") == [(ts("2024-01-01 10:00:00"), 0)]
    assert _slices(spark, "2024-01-01 11:30:00", "2024-01-01 10:20:00") == []


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10 * 3_600_000), st.integers(0, 9 * 3_600_000)), min_size=1, max_size=12))
def test_slices_add_up_and_shares_sum_to_one(spark, intervals):
    base = 1_704_067_200_000  # 2024-01-01 00:00:00 UTC in ms
    rows = [(i, 1, base + a, base + a + d) for i, (a, d) in enumerate(intervals)]
    df = (spark.createDataFrame(rows, "id long, wh long, s long, e long")
          .select("id", "wh", F.timestamp_millis("s").alias("s"), F.timestamp_millis("e").alias("e")))
    sl = share_of_group(hour_slices(df, "s", "e"), "slice_ms", ["wh", "hour_start"])
    per = {r["id"]: r["t"] for r in sl.groupBy("id").agg(F.sum("slice_ms").alias("t")).collect()}
    for i, (_, d) in enumerate(intervals):
        assert per.get(i, 0) == d
    for r in sl.groupBy("hour_start").agg(F.sum("share").alias("s"), F.sum("slice_ms").alias("m")).collect():
        assert abs(r["s"] - (1.0 if r["m"] > 0 else 0.0)) < 1e-9


def test_access_objects_json_shapes(spark):
    access = table(spark, "access_history", [
        {"query_id": "q1", "base_objects_accessed": '[{"objectName":"A.B.C"},{"objectname":"X.Y.Z"},{"objectDomain":"T"}]'},
        {"query_id": "q2", "base_objects_accessed": '[{"objectName":"A.B'},
        {"query_id": "q3", "base_objects_accessed": None},
        {"query_id": "q4", "base_objects_accessed": "[]"},
        {"query_id": "q5", "base_objects_accessed": '[{"objectName":"DB.\\"S.X\\".T"},{"objectName":"ONLY.TWO"}]'},
        {"query_id": "q6", "base_objects_accessed": '{"objectName":"A.B.C"}'},
        {"query_id": "q7", "base_objects_accessed": '[{"objectName":"@DB.SCH.STAGE"},{"objectName":"@DB.SCH.STAGE"}]'},
    ])
    got = sorted(tuple(r) for r in accessed_objects(access).collect())
    assert got == [("q1", "A", "B", "C"), ("q5", "DB", "S", "X"), ("q5", "ONLY", "TWO", ""),
                   ("q7", "@DB", "SCH", "STAGE"), ("q7", "@DB", "SCH", "STAGE")]


def test_object_names_skip_missing(spark):
    df = spark.createDataFrame([('[{"objectName":"A"},{"x":1}]',)], "j string")
    assert df.select(object_names("j")).first()[0] == ["A"]


def test_surrogate_key_matches_md5_of_joined_text(spark):
    df = spark.createDataFrame([("a", None, 3)], "x string, y string, z long")
    got = df.select(C.surrogate_key("x", "y", "z")).first()[0]
    want = hashlib.md5("a-_dbt_utils_surrogate_key_null_-3".encode()).hexdigest()
    assert got == want


def test_blank_handling(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), (" x ",)], "v string")
    rows = df.select(C.first_non_blank("v").alias("a"), C.trimmed_or_na("v").alias("b"), C.na("v").alias("c")).collect()
    assert [tuple(r) for r in rows] == [("N/A", "N/A", "N/A"), ("N/A", "N/A", ""), ("N/A", "N/A", "  "),
                                        (" x ", "x", " x ")]


def test_spines(spark):
    import datetime as dt
    from costlens.operators.intervals import date_spine, hour_spine
    days = [r[0] for r in date_spine(spark, dt.date(2024, 1, 31), 3).orderBy("date").collect()]
    assert days == [dt.date(2024, 1, 29), dt.date(2024, 1, 30), dt.date(2024, 1, 31)]
    hours = hour_spine(spark, dt.date(2024, 1, 31), 2).orderBy("hour_start").collect()
    assert [tuple(h) for h in hours] == [(ts("2024-01-31 22:00:00"), ts("2024-01-31 23:00:00")),
                                         (ts("2024-01-31 23:00:00"), ts("2024-02-01 00:00:00"))]


def test_register_views(spark, sf001):
    from costlens.sources.readers import UsageLog, register_views
    names = register_views(UsageLog(spark, sf001))
    assert "query_history" in names
    assert spark.sql("SELECT count(*) FROM error_codes").first()[0] == 60
