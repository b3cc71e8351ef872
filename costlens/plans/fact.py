"""The usage fact: each statement's measures and costs split over the tables it read.

One row per staged statement and distinct (database, schema, table) it read,
for statements that have a cost row, at least one named object and a session
whose login is known.

Two modes:

* ``corrected=False`` reproduces the original mart's arithmetic and keys: the
  divisor counts distinct bare table names while repeated objects add up, the
  table key hashes (database, table, schema), the statement key is hashed and
  the access key raw, and the other keys hash raw values.
* ``corrected=True`` divides by the number of distinct qualified tables, so a
  statement's rows add up to its measures, and hashes every key with the rule
  of the dimension it points to, so every key finds its dimension row.

All inputs joined here are keyed by ``query_id`` except sessions; the plan
shuffles statements, objects and costs on ``query_id`` once and the sessions
on ``session_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions import columns as C
from costlens.functions.columns import first_non_blank, key_text, surrogate_key

BYTE_MEASURES = ["bytes_scanned", "outbound_data_transfer_bytes", "inbound_data_transfer_bytes",
                 "external_function_total_sent_bytes"]
COST_MEASURES = ["compute_cost", "cloud_services_cost", "query_cost"]
MEASURES = ["query_time_in_secs"] + BYTE_MEASURES + COST_MEASURES
KEY_COLUMNS = ["access_history_id", "login_history_id", "combined_session_id", "query_id",
               "database_id", "error_id", "roles_id", "schema_id", "tags_id", "combined_users_id",
               "combined_warehouse_id", "table_id"]
FACT_COLUMNS = KEY_COLUMNS + ["query_start_dt", "query_end_dt"] + MEASURES + [
    "currency", "createdts", "updateddts"]


def _query_keys(corrected: bool) -> dict[str, F.Column]:
    """The text that each key hashes; names shuffle in far fewer bytes than their hashes."""
    if not corrected:
        return {
            "database_id": key_text("database_name"),
            "error_id": key_text("error_code"),
            "roles_id": key_text("role_name"),
            "schema_id": key_text("database_name", "schema_name"),
            "tags_id": key_text("query_tag", "database_name", "schema_name"),
            "combined_users_id": key_text("user_name"),
            "combined_warehouse_id": key_text("warehouse_name"),
        }
    return {
        "database_id": key_text(C.trimmed_or_na("database_name")),
        "error_id": key_text(F.coalesce("error_code", F.lit("0"))),
        "roles_id": key_text(first_non_blank("role_name")),
        "schema_id": key_text(first_non_blank("database_name"), first_non_blank("schema_name")),
        "tags_id": key_text(first_non_blank("query_tag"), first_non_blank("database_name"),
                            first_non_blank("schema_name")),
        "combined_users_id": key_text(first_non_blank("user_name")),
        "combined_warehouse_id": key_text(first_non_blank("warehouse_name")),
    }


def fact_usage_metrics(staged_queries: DataFrame, objects: DataFrame, sessions: DataFrame,
                       costs: DataFrame, run_ts: dt.datetime, corrected: bool = True,
                       dim_table: DataFrame | None = None, spread: str | None = None) -> DataFrame:
    """Build the fact from staged statements, their objects, sessions and costs.

    ``spread`` names a column by which the rows are dealt out evenly for writing, before their keys are hashed.
    """
    keys = _query_keys(corrected)
    q = staged_queries.select(
        "query_id", "session_id",
        *[v.alias("_k_" + k) for k, v in keys.items()],
        C.date_key("start_time").alias("query_start_dt"), C.date_key("end_time").alias("query_end_dt"),
        ((F.unix_millis("end_time") - F.unix_millis("start_time")) / 1000.0).alias("query_time_in_secs"),
        *[F.col(b).cast("double").alias(b) for b in BYTE_MEASURES])

    # Objects per statement: the divisor over all of the statement's objects,
    # then occurrences per trimmed triple.  Both group by query_id first, so
    # the window's shuffle also serves the aggregate and the joins below.
    objs = objects.select(
        "query_id", F.col("table_name").alias("_raw_table"),
        C.trimmed_or_na("database_name").alias("database_name"),
        C.trimmed_or_na("schema_name").alias("schema_name"),
        C.trimmed_or_na("table_name").alias("table_name"))
    by_query = Window.partitionBy("query_id")
    if corrected:
        n = F.size(F.collect_set(F.struct("database_name", "schema_name", "table_name")).over(by_query))
    else:
        n = F.size(F.collect_set("_raw_table").over(by_query))
    per_triple = (objs.withColumn("_n", n)
                  .groupBy("query_id", "database_name", "schema_name", "table_name", "_n")
                  .agg(F.count(F.lit(1)).alias("_occurrences"))
                  .withColumn("_w", F.lit(1) if corrected else F.col("_occurrences")))

    if corrected:
        if dim_table is None:
            raise ValueError("the corrected fact needs dim_table for its table keys")
        dt_keys = dim_table.select(
            "table_id", *[k.alias(n) for k, n in zip(
                [C.trimmed_or_na("table_catalog"), C.trimmed_or_na("table_schema"),
                 C.trimmed_or_na("table_name")], ["_dc", "_ds", "_dtn"])])
        # Catalog names can differ in outer spaces only; one of them stands for the trimmed name.
        dt_keys = dt_keys.groupBy("_dc", "_ds", "_dtn").agg(F.min("table_id").alias("table_id"))
        per_triple = (per_triple.join(
            dt_keys, (per_triple["database_name"] == dt_keys["_dc"])
            & (per_triple["schema_name"] == dt_keys["_ds"]) & (per_triple["table_name"] == dt_keys["_dtn"]),
            "left").drop("_dc", "_ds", "_dtn"))
    else:
        per_triple = per_triple.withColumn(
            "table_id", surrogate_key("database_name", "table_name", "schema_name"))

    sess = (sessions.dropDuplicates(["session_id"]).where(F.col("login_event_id").isNotNull())
            .select("session_id", "login_event_id"))
    c = costs.select("query_id", *[F.round(F.col(m), 5).alias(m) for m in COST_MEASURES], "currency")

    j = (q.join(c, "query_id").join(per_triple, "query_id").join(sess, "session_id"))
    j = j.hint("rebalance", spread) if spread else j
    measure = {m: (F.col(m) * F.col("_w") / F.col("_n")).cast("double") for m in MEASURES}
    ts = F.lit(run_ts).cast("timestamp")
    statement = [F.col("query_id"), surrogate_key("query_id")]
    access_id, query_id = reversed(statement) if corrected else statement
    out = j.select(
        access_id.alias("access_history_id"), surrogate_key("login_event_id").alias("login_history_id"),
        surrogate_key("session_id").alias("combined_session_id"), query_id.alias("query_id"),
        *[F.md5("_k_" + k).alias(k) for k in keys],
        "table_id", "query_start_dt", "query_end_dt",
        *[measure[m].alias(m) for m in MEASURES], "currency",
        ts.alias("createdts"), ts.alias("updateddts"))
    return out

