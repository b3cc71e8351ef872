"""Reports over the raw statement log: failures, queuing, long runs, activity.

The log holds exact repeated rows, and rows sharing a ``query_id`` are copies,
so every report first keeps one row per ``query_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions import columns as C
from costlens.functions.columns import MICROS_PER_HOUR, NA

FAILED_STATUSES = ["FAIL", "INCIDENT"]
BURST_GAP_MINUTES = 30


def distinct_statements(queries: DataFrame) -> DataFrame:
    return queries.dropDuplicates(["query_id"])


def failed_queries_by_error(queries: DataFrame, error_codes: DataFrame) -> DataFrame:
    """Daily failed statements per error code, with the code's type from the lookup."""
    failed = distinct_statements(queries).where(F.col("execution_status").isin(FAILED_STATUSES))
    lookup = error_codes.dropDuplicates(["error_code"]).select(
        F.col("error_code").alias("_code"), F.col("error_type").alias("_type"))
    agg = (failed.groupBy(F.to_date("start_time").alias("date"),
                          F.coalesce("error_code", F.lit(NA)).alias("error_code"))
           .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("user_name").alias("user_count"),
                # The message of the latest failure, NULL when that one has none.
                F.max_by("error_message", F.struct("start_time", "query_id")).alias("sample_message")))
    return (agg.join(lookup, agg["error_code"] == lookup["_code"], "left")
            .select("date", "error_code", F.coalesce("_type", F.lit(NA)).alias("error_type"),
                    "failures", "user_count", "sample_message"))


def queue_time_by_warehouse(queries: DataFrame) -> DataFrame:
    q = distinct_statements(queries).where(F.col("warehouse_name").isNotNull())
    waited = ((F.col("queued_overload_time") > 0) | (F.col("queued_provisioning_time") > 0)
              | (F.col("queued_repair_time") > 0))
    return (q.groupBy("warehouse_name", F.to_date("start_time").alias("date"))
            .agg(F.count(F.lit(1)).alias("query_count"),
                 F.sum("queued_overload_time").cast("long").alias("overload_ms"),
                 F.sum("queued_provisioning_time").cast("long").alias("provisioning_ms"),
                 F.sum("queued_repair_time").cast("long").alias("repair_ms"),
                 F.count_if(F.coalesce(waited, F.lit(False))).alias("_waited"))
            .withColumn("queued_share", F.col("_waited") / F.col("query_count"))
            .drop("_waited"))


def long_running_queries(queries: DataFrame, k: int = 5) -> DataFrame:
    """Per warehouse, the ``k`` statements with the longest elapsed time.

    The row-number filter is planned as a ``WindowGroupLimit`` that keeps only
    ``k`` rows per warehouse in each task before the shuffle, so a busy
    warehouse does not gather all its statements in one task.
    """
    q = distinct_statements(queries).where(F.col("warehouse_name").isNotNull() & F.col("end_time").isNotNull())
    w = Window.partitionBy("warehouse_name").orderBy(F.col("total_elapsed_time").desc_nulls_last(),
                                                     F.col("query_id").asc())
    return (q.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("warehouse_name", F.col("rank").cast("int"), "query_id", "user_name", "query_type",
                    "total_elapsed_time"))


def usage_by_hour_of_week(queries: DataFrame) -> DataFrame:
    return (distinct_statements(queries)
            .groupBy(C.na("warehouse_name").alias("warehouse_name"),
                     (F.weekday("start_time") + 1).cast("int").alias("weekday"),
                     F.hour("start_time").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("query_count"), F.count_distinct("user_name").alias("user_count")))


def elapsed_quantiles_per_warehouse(queries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 elapsed time per warehouse (rank error 1/accuracy)."""
    q = distinct_statements(queries).where(F.col("warehouse_name").isNotNull() & F.col("end_time").isNotNull())
    p = F.percentile_approx("total_elapsed_time", [0.5, 0.9, 0.99], accuracy)
    return (q.groupBy("warehouse_name").agg(F.count(F.lit(1)).alias("query_count"), p.alias("_p"))
            .select("warehouse_name", "query_count", F.col("_p")[0].cast("long").alias("p50"),
                    F.col("_p")[1].cast("long").alias("p90"), F.col("_p")[2].cast("long").alias("p99")))


def user_activity_sessions(queries: DataFrame, gap_minutes: int = BURST_GAP_MINUTES) -> DataFrame:
    """Bursts of each user's statements separated by more than ``gap_minutes`` idle.

    A statement starts a new burst when it starts more than the gap after the
    latest end of all the user's earlier statements.  Computed in two passes so
    that a user with a large share of all statements is never one task:

    1. per (user, hour) with the same rule applied to that hour only, giving
       local bursts; every true burst boundary is also a local one, since the
       local "latest earlier end" can only be smaller;
    2. per user over the local bursts, which are far fewer than statements: a
       local burst starts a true burst exactly when it begins more than the
       gap after the latest end of all earlier local bursts.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    q = (distinct_statements(queries)
         .select("user_name", "query_id", "warehouse_name", "start_time",
                 F.coalesce("end_time", "start_time").alias("end_time"))
         .withColumn("_hour", F.date_trunc("hour", "start_time")))

    def bursts(df: DataFrame, keys: list[str], order: list, start: str, end: str, flag: str) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(*order)
        prev_end = F.max(F.unix_micros(end)).over(w.rowsBetween(Window.unboundedPreceding, -1))
        new = prev_end.isNull() | (F.unix_micros(start) > prev_end + F.lit(gap_us))
        return df.withColumn(flag, new.cast("int")).withColumn(
            flag + "_id", F.sum(flag).over(w.rowsBetween(Window.unboundedPreceding, 0)))

    local = bursts(q, ["user_name", "_hour"], [F.col("start_time"), F.col("query_id")],
                   "start_time", "end_time", "_l")
    pieces = (local.groupBy("user_name", "_hour", "_l_id")
              .agg(F.min_by(F.struct("start_time", "query_id"), F.struct("start_time", "query_id")).alias("_first"),
                   F.max("end_time").alias("_end"), F.count(F.lit(1)).alias("_n"),
                   F.collect_set("warehouse_name").alias("_whs"))
              .select("user_name", F.col("_first.start_time").alias("_start"),
                      F.col("_first.query_id").alias("_qid"), "_end", "_n", "_whs"))
    merged = bursts(pieces, ["user_name"], [F.col("_start"), F.col("_qid")], "_start", "_end", "_g")
    return (merged.groupBy("user_name", "_g_id")
            .agg(F.min("_start").alias("burst_start"), F.max("_end").alias("burst_end"),
                 F.sum("_n").alias("query_count"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("_whs")))).cast("long").alias("warehouse_count"))
            .select("user_name", "burst_start", "burst_end", F.col("query_count").cast("long"), "warehouse_count"))


def _executing_intervals(queries: DataFrame) -> DataFrame:
    """Execution intervals of warehouse statements cut at clock hours."""
    from costlens.operators.intervals import hour_slices
    from costlens.plans.costs import with_execution_start
    q = (with_execution_start(distinct_statements(queries))
         .where(F.col("warehouse_id").isNotNull() & F.col("end_time").isNotNull())
         .select("query_id", "warehouse_id", "execution_start_time", "end_time"))
    s = hour_slices(q, "execution_start_time", "end_time")
    h = F.unix_micros("hour_start")
    return s.select("query_id", "warehouse_id", "hour_start",
                    F.greatest(F.unix_micros("execution_start_time"), h).alias("_lo"),
                    F.least(F.unix_micros("end_time"), h + F.lit(MICROS_PER_HOUR)).alias("_hi"))


def warehouse_concurrency_peak(queries: DataFrame) -> DataFrame:
    """Per warehouse and hour, the most statements executing at one instant.

    A sweep over +1/-1 events within each (warehouse, hour): intervals are
    half-open, so at a tie an end is counted before a start.  Partitioning by
    warehouse-hour bounds each window partition to one hour of one warehouse.
    """
    iv = _executing_intervals(queries).where(F.col("_lo") < F.col("_hi"))
    ev = iv.select("warehouse_id", "hour_start", "query_id",
                   F.explode(F.array(F.struct(F.col("_lo").alias("t"), F.lit(1).alias("d")),
                                     F.struct(F.col("_hi").alias("t"), F.lit(-1).alias("d")))).alias("e"))
    w = (Window.partitionBy("warehouse_id", "hour_start")
         .orderBy(F.col("e.t"), F.col("e.d"), F.col("query_id"))
         .rowsBetween(Window.unboundedPreceding, 0))
    running = ev.withColumn("_running", F.sum("e.d").over(w))
    return (running.groupBy("warehouse_id", "hour_start")
            .agg(F.count_if(F.col("e.d") == 1).alias("query_count"),
                 F.max("_running").cast("long").alias("peak_concurrency")))


def busy_time_per_hour(queries: DataFrame) -> DataFrame:
    """Per (warehouse, hour): milliseconds covered by at least one executing statement."""
    iv = _executing_intervals(queries).where(F.col("_lo") < F.col("_hi"))
    w = Window.partitionBy("warehouse_id", "hour_start").orderBy("_lo", "_hi", "query_id")
    reach = F.max("_hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    islands = (iv.withColumn("_reach", reach)
               .withColumn("_new", (F.col("_reach").isNull() | (F.col("_lo") > F.col("_reach"))).cast("int"))
               .withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    per_island = islands.groupBy("warehouse_id", "hour_start", "_island").agg(
        F.min("_lo").alias("_a"), F.max("_hi").alias("_b"), F.count(F.lit(1)).alias("_n"))
    return per_island.groupBy("warehouse_id", "hour_start").agg(
        (F.sum(F.col("_b") - F.col("_a")) / 1000).cast("long").alias("busy_ms"),
        F.sum("_n").cast("long").alias("statement_slices"))


def auto_suspend_simulation(queries: DataFrame, seconds: tuple[int, ...] = (60, 300, 600, 1800)) -> DataFrame:
    """How long each warehouse would run, and how often it would start, under different auto-suspend times.

    Statements that run one into the other are joined within each clock hour, and
    so are those less than the shortest suspend time apart.  That leaves a
    warehouse a few dozen runs an hour, however many statements it had, and only
    these are put in order over the whole span.
    """
    def joined(runs: DataFrame, gap: int) -> DataFrame:
        hour = Window.partitionBy("warehouse_id", "hour_start").orderBy("lo", "hi")
        reach = F.max("hi").over(hour.rowsBetween(Window.unboundedPreceding, -1))
        first = runs.withColumn("first", F.coalesce((F.col("lo") > reach + gap).cast("int"), F.lit(1)))
        return (first.withColumn("run", F.sum("first").over(hour.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("warehouse_id", "hour_start", "run")
                .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("busy").alias("busy")).drop("run"))

    statements = (_executing_intervals(queries).where(F.col("_lo") < F.col("_hi"))
                  .select("warehouse_id", "hour_start", F.col("_lo").alias("lo"), F.col("_hi").alias("hi"), F.lit(0).cast("long").alias("busy")))
    busy = joined(statements, 0).withColumn("busy", F.col("hi") - F.col("lo"))
    runs = joined(busy, min(seconds) * 1_000_000)
    idle = F.lead("lo").over(Window.partitionBy("warehouse_id").orderBy("lo")) - F.col("hi")
    wait = F.col("suspend_seconds") * 1_000_000
    options = F.explode(F.array(*[F.lit(s).cast("long") for s in seconds])).alias("suspend_seconds")
    return (runs.withColumn("idle", idle).select("*", options).groupBy("warehouse_id", "suspend_seconds")
            .agg(F.count_if(F.col("idle").isNull() | (F.col("idle") > wait)).alias("start_count"),
                 (F.sum(F.col("hi") - F.col("lo") + F.least("idle", wait)) / 1e6).alias("running_seconds"),
                 (F.sum("busy") / 1e6).alias("busy_seconds"))
            .withColumn("idle_seconds", F.col("running_seconds") - F.col("busy_seconds")))


def warehouse_utilization_hourly(queries: DataFrame, metering: DataFrame) -> DataFrame:
    """Per metered warehouse-hour: busy time, its share of the hour and credits per busy hour."""
    busy = busy_time_per_hour(queries)
    m = metering.select("warehouse_id", F.col("start_time").alias("hour_start"),
                        F.col("credits_used_compute").cast("double").alias("_credits"))
    busy_ms = F.coalesce("busy_ms", F.lit(0)).cast("long")
    return (m.join(busy, ["warehouse_id", "hour_start"], "left")
            .select("warehouse_id", "hour_start", busy_ms.alias("busy_ms"),
                    (busy_ms / F.lit(3_600_000.0)).alias("utilization"), "_credits")
            .select("warehouse_id", "hour_start", "busy_ms", "utilization",
                    F.when(F.col("busy_ms") > 0, F.col("_credits") / F.col("utilization")).alias(
                        "credits_per_busy_hour")))


def user_activity_summary(queries: DataFrame, logins: DataFrame, users: DataFrame) -> DataFrame:
    """Per user name of the statement log: span, volume, failures, last successful login.

    ``in_catalog`` tells whether the newest catalogued incarnation of the name is not dropped.
    """
    q = (distinct_statements(queries).groupBy("user_name")
         .agg(F.min("start_time").alias("first_query"), F.max("start_time").alias("last_query"),
              F.count(F.lit(1)).alias("query_count"),
              F.count_distinct(F.to_date("start_time")).alias("active_days"),
              F.count_if(F.col("execution_status").isin(FAILED_STATUSES)).alias("failed_count")))
    last = logins.where(F.col("is_success") == "YES").groupBy("user_name").agg(
        F.max("event_timestamp").alias("last_login"))
    known = users.groupBy(F.col("name").alias("user_name")).agg(
        F.max_by(F.col("deleted_on").isNull(), F.struct("created_on", "user_id")).alias("_current"))
    return (q.join(last, "user_name", "left").join(known, "user_name", "left")
            .select("user_name", "first_query", "last_query", "query_count", "active_days", "failed_count",
                    "last_login", F.coalesce("_current", F.lit(False)).alias("in_catalog")))
