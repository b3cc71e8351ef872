"""Login and session reports: failures, spraying addresses, clients, inactive users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions import columns as C
from costlens.plans.dimensions import latest_users

INACTIVE_DAYS = 30
SPRAY_WINDOW_MINUTES = 60
SPRAY_MIN_USERS = 5


def failed_logins(logins: DataFrame) -> DataFrame:
    return logins.where(F.col("is_success") == "NO")


def login_failures_by_user(logins: DataFrame) -> DataFrame:
    return (failed_logins(logins)
            .groupBy("user_name", F.to_date("event_timestamp").alias("date"),
                     F.coalesce("error_code", F.lit(0)).cast("long").alias("error_code"))
            .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("client_ip").alias("distinct_ips"),
                 F.min("event_timestamp").alias("first_failure"), F.max("event_timestamp").alias("last_failure")))


def password_spray_suspects(logins: DataFrame, window_minutes: int = SPRAY_WINDOW_MINUTES,
                            min_users: int = SPRAY_MIN_USERS) -> DataFrame:
    """Addresses whose failures in some window [t, t + window) name ``min_users`` users.

    Windows start at each failure time.  A user counts in the windows that start
    within ``window`` before one of their failures; these spans are cut so that
    they don't overlap, and the users of a window are the spans open at its
    start.  Openings and closings combine per time, then per minute, so the
    running count of a busy address is split by minutes.
    """
    span_us = window_minutes * 60 * 1_000_000
    times = (failed_logins(logins).where(F.col("client_ip").isNotNull() & F.col("event_timestamp").isNotNull())
             .select("client_ip", F.upper("user_name").alias("_user"), F.unix_micros("event_timestamp").alias("_t"))
             .distinct())
    before = F.lag("_t").over(Window.partitionBy("client_ip", "_user").orderBy("_t"))
    named = F.col("_user").isNotNull().cast("long")

    def change(at: Column, users: Column, is_start: bool) -> Column:
        return F.struct(at.alias("_at"), users.alias("_change"), F.lit(is_start).alias("_start"))

    changes = times.withColumn("_open", F.greatest(F.col("_t") - span_us, before) + 1).select("client_ip", F.inline(F.array(
        change(F.col("_open"), named, False), change(F.col("_t"), F.lit(0).cast("long"), True),
        change(F.col("_t") + 1, -named, False))))
    per_time = (changes.groupBy("client_ip", "_at").agg(F.sum("_change").alias("_change"), F.max("_start").alias("_start"))
                .withColumn("_minute", F.floor(F.col("_at") / F.lit(60_000_000))))
    earlier = Window.partitionBy("client_ip").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = (per_time.groupBy("client_ip", "_minute").agg(F.sum("_change").alias("_sum"))
               .select("client_ip", "_minute", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried")))
    so_far = Window.partitionBy("client_ip", "_minute").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    windows = (per_time.withColumn("_users", F.sum("_change").over(so_far)).join(carried, ["client_ip", "_minute"])
               .withColumn("_users", F.col("_users") + F.col("_carried"))
               .where(F.col("_start") & (F.col("_users") >= min_users)))
    first = windows.groupBy("client_ip").agg(F.min_by(
        F.struct(F.timestamp_micros("_at").alias("event_timestamp"), "_users"), F.col("_at")).alias("_first"))
    totals = failed_logins(logins).groupBy("client_ip").agg(F.count(F.lit(1)).alias("total_failures"))
    return (first.join(totals, "client_ip")
            .select("client_ip", F.col("_first.event_timestamp").alias("window_start"),
                    F.col("_first._users").cast("long").alias("users_in_window"), "total_failures"))


def client_version_mix(sessions: DataFrame) -> DataFrame:
    return (sessions.dropDuplicates(["session_id"])
            .groupBy(C.na("client_application_id").alias("client_application_id"),
                     C.na("client_version").alias("client_version"))
            .agg(F.count(F.lit(1)).alias("session_count"), F.count_distinct("user_name").alias("user_count"),
                 F.min("created_on").alias("first_seen"), F.max("created_on").alias("last_seen")))


def session_client_environment(sessions: DataFrame) -> DataFrame:
    env = F.col("client_environment")
    is_object = env.rlike(r"^\s*\{")
    os_ = F.when(is_object, C.json_text_field(env, "OS"))
    app = F.when(is_object, C.json_text_field(env, "APPLICATION"))
    return (sessions.dropDuplicates(["session_id"])
            .groupBy(C.na(os_).alias("os"), C.na(app).alias("application"))
            .agg(F.count(F.lit(1)).alias("session_count"), F.count_distinct("user_name").alias("user_count")))


def inactive_users(users: DataFrame, queries: DataFrame, logins: DataFrame,
                   days: int = INACTIVE_DAYS) -> DataFrame:
    """Current catalogued users with no statement and no successful login in the
    last ``days`` days before the newest statement start."""
    end = queries.agg(F.max("start_time").alias("_end"))
    lo = F.col("_end") - F.expr(f"INTERVAL {days} DAYS")

    def activity(df: DataFrame, ts: str, name: str) -> DataFrame:
        j = df.crossJoin(F.broadcast(end))
        recent = (F.col(ts) > lo) & (F.col(ts) <= F.col("_end"))
        return j.groupBy("user_name").agg(F.max(ts).alias(name),
                                          F.max(F.coalesce(recent, F.lit(False))).alias(name + "_recent"))

    q = activity(queries.select("user_name", "start_time"), "start_time", "last_query")
    lg = activity(logins.where(F.col("is_success") == "YES").select("user_name", "event_timestamp"),
                  "event_timestamp", "last_login")
    u = latest_users(users).where(F.col("deleted_on").isNull() & ~F.coalesce(F.col("disabled"), F.lit(False)))
    j = (u.join(q, u["name"] == q["user_name"], "left").drop("user_name")
         .join(lg, u["name"] == lg["user_name"], "left"))
    active = F.coalesce("last_query_recent", F.lit(False)) | F.coalesce("last_login_recent", F.lit(False))
    return j.where(~active).select("name", "created_on", "default_role", "last_query", "last_login")
