"""Reports with a row per column of each access record. All rows are made up."""

from __future__ import annotations

import json

from costlens.plans import access
from tests.builders import table, ts
from tests.compare import rows_shuffled


def _records(spark, n, columns):
    objects = json.dumps([{"objectName": "A.B.C", "columns": [{"columnName": f"C{i}"} for i in range(columns)]}])
    return table(spark, "access_history", [
        {"query_id": f"q{i // 2}", "user_name": f"u{i % 3}", "query_start_time": ts("2025-01-01"), "base_objects_accessed": objects,
         "objects_modified": "[]"} for i in range(n)])


def test_records_are_shuffled_instead_of_their_columns(spark):
    records = _records(spark, 2000, 50)
    log = access.column_access_log(records, table(spark, "query_history", []))
    assert len(log.collect()) == 2000 * 50 and rows_shuffled(log) < 3 * 2000
    usage = access.column_usage(records)
    assert {tuple(r)[2:4] for r in usage.collect()} == {(1000, 3)} and rows_shuffled(usage) < 10 * 2000


def test_parts_keep_their_size_as_the_log_grows(spark, monkeypatch):
    monkeypatch.setattr(access, "RECORDS_PER_PART", 20)
    parts = access.dealt_by_statement(_records(spark, 2000, 1)).rdd.glom().map(len).collect()
    assert len(parts) == 100 and max(parts) < 60
