"""Build small input tables with the declared schemas; unspecified columns are NULL.

The rows the tests build with these helpers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from costlens.sources import schemas


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = schemas.DECLARED[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def query(qid: str, start: str, end: str | None, **kw) -> dict:
    row = {"query_id": qid, "query_text": "select 1", "query_type": "SELECT", "session_id": 1,
           "user_name": "U1", "start_time": ts(start), "end_time": ts(end) if end else None,
           "execution_status": "SUCCESS", "compilation_time": 0, "queued_provisioning_time": 0,
           "queued_repair_time": 0, "queued_overload_time": 0, "list_external_files_time": 0,
           "total_elapsed_time": 0, "bytes_scanned": 0, "outbound_data_transfer_bytes": 0,
           "inbound_data_transfer_bytes": 0, "external_function_total_sent_bytes": 0,
           "credits_used_cloud_services": Decimal(0)}
    row.update(kw)
    return row
