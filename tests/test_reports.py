"""Hand-worked rows for reports over the statement log and the warehouse listings."""

from __future__ import annotations

import datetime as dt

from costlens.plans import activity
from costlens.sources.readers import UsageLog

T = dt.datetime(2025, 1, 1, 10)


def _at(minutes):
    return T + dt.timedelta(minutes=minutes)


def _statements(spark, rows):
    waits = ("queued_overload_time", "queued_provisioning_time", "queued_repair_time", "compilation_time",
             "list_external_files_time")
    schema = ("query_id string, user_name string, warehouse_id long, warehouse_name string, warehouse_size string, "
              "execution_status string, error_code string, error_message string, start_time timestamp, end_time timestamp, "
              + ", ".join(f"{w} long" for w in waits))
    return spark.createDataFrame([(*r, 0, 0, None, 0, 0) for r in rows], schema)


def test_concurrency_counts_half_open_intervals_without_a_size(spark):
    q = _statements(spark, [
        ("a", "U", 1, "W", None, "SUCCESS", None, None, _at(0), _at(70)),
        ("b", "U", 1, "W", None, "SUCCESS", None, None, _at(10), _at(20)),
        ("c", "U", 1, "W", None, "SUCCESS", None, None, _at(20), _at(30)),
        ("d", "U", 1, "W", None, "SUCCESS", None, None, _at(5), _at(5))])
    got = {tuple(r) for r in activity.warehouse_concurrency_peak(q).collect()}
    assert got == {(1, _at(0), 3, 2), (1, _at(60), 1, 1)}


def test_latest_failure_gives_the_message_even_when_it_has_none(spark):
    q = _statements(spark, [
        ("a", "U", 1, "W", "S", "FAIL", "000001", "first", _at(0), _at(1)),
        ("b", "V", 1, "W", "S", "INCIDENT", "000001", None, _at(2), _at(3))])
    codes = spark.createDataFrame([("SQL", "000001", "x")], "error_type string, error_code string, description string")
    assert [tuple(r) for r in activity.failed_queries_by_error(q, codes).collect()] == [
        (T.date(), "000001", "SQL", 2, 2, None)]


def test_users_are_those_of_the_log_and_dropped_ones_are_not_in_the_catalog(spark):
    q = _statements(spark, [("a", "U", 1, "W", "S", "FAIL", None, None, _at(0), _at(1)),
                            ("b", "V", 1, "W", "S", "SUCCESS", None, None, _at(2), _at(3))])
    logins = spark.createDataFrame([("U", "YES", _at(9)), ("u", "YES", _at(10)), ("X", "YES", _at(1))],
                                   "user_name string, is_success string, event_timestamp timestamp")
    users = spark.createDataFrame([(1, "U", _at(0), _at(1)), (2, "U", _at(2), None), (3, "V", _at(0), _at(5))],
                                  "user_id long, name string, created_on timestamp, deleted_on timestamp")
    got = {r.user_name: (r.failed_count, r.last_login, r.in_catalog) for r in activity.user_activity_summary(q, logins, users).collect()}
    assert got == {"U": (1, _at(9), True), "V": (0, None, False)}


def test_optional_catalog_is_found_by_uri(spark, scratch_dir):
    rows = spark.createDataFrame([("R", _at(0))], "name string, created_on timestamp")
    rows.selectExpr("name", "'c' comment", "'o' owner", "created_on", "cast(null as timestamp) deleted_on").write.parquet(
        f"{scratch_dir}/catalog_roles.parquet")
    for folder in (scratch_dir, f"file://{scratch_dir}"):
        log = UsageLog(spark, folder)
        assert log.table("catalog_roles").count() == 1 and log.table("catalog_tags").count() == 0
