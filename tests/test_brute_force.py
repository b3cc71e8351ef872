"""Queries without reference SQL, checked against plain-Python brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F

from costlens import jobs
from costlens.plans import access, activity, security
from tests.builders import query, table, ts


def _bursts_brute(rows, gap=dt.timedelta(minutes=30)):
    out = []
    by_user = defaultdict(list)
    for r in rows:
        by_user[r["user_name"]].append(r)
    for user, rs in by_user.items():
        rs.sort(key=lambda r: (r["start_time"], r["query_id"]))
        cur = None
        for r in rs:
            end = r["end_time"] or r["start_time"]
            if cur is None or r["start_time"] > cur["max_end"] + gap:
                cur = {"user": user, "start": r["start_time"], "max_end": end, "n": 0, "wh": set()}
                out.append(cur)
            cur["max_end"] = max(cur["max_end"], end)
            cur["n"] += 1
            if r["warehouse_name"] is not None:
                cur["wh"].add(r["warehouse_name"])
    return sorted((b["user"], b["start"], b["max_end"], b["n"], len(b["wh"])) for b in out)


def test_bursts_match_brute_force_across_midnight(spark):
    # Made-up statements: a long statement keeps a burst open past midnight.
    qs = table(spark, "query_history", [
        query("a", "2024-01-01 23:00:00", "2024-01-02 01:00:00", user_name="U", warehouse_name="W1"),
        query("b", "2024-01-02 01:20:00", "2024-01-02 01:25:00", user_name="U", warehouse_name="W2"),
        query("c", "2024-01-02 02:00:00", "2024-01-02 02:01:00", user_name="U"),
        query("d", "2024-01-02 02:00:00", None, user_name="U"),
        query("e", "2024-01-02 02:31:01", "2024-01-02 02:32:00", user_name="U"),
        query("e", "2024-01-02 02:31:01", "2024-01-02 02:32:00", user_name="U"),
        query("f", "2024-01-02 00:10:00", "2024-01-02 00:20:00", user_name="V"),
    ])
    got = sorted(tuple(r) for r in activity.user_activity_sessions(qs).collect())
    assert got == _bursts_brute([r.asDict() for r in qs.dropDuplicates(["query_id"]).collect()])


def test_bursts_on_real_log(spark, sf01):
    got = jobs.user_activity_sessions(spark, sf01)
    rows = [r.asDict() for r in spark.read.parquet(f"{sf01}/query_history.parquet")
            .dropDuplicates(["query_id"]).select("user_name", "query_id", "start_time", "end_time",
                                                 "warehouse_name").collect()]
    assert sorted(tuple(r) for r in got.collect()) == _bursts_brute(rows)


def test_password_spray_brute_force(spark, sf01):
    logs = spark.read.parquet(f"{sf01}/login_history.parquet").where("is_success = 'NO'").toPandas()
    expect = {}
    for ip, g in logs.groupby("client_ip"):
        times = sorted(zip(g.event_timestamp, g.user_name.str.upper()))
        for t, _ in times:
            users = {u for s, u in times if t <= s < t + pd.Timedelta(minutes=60)}
            if len(users) >= 5:
                t = t.tz_convert("UTC").tz_localize(None) if t.tzinfo is not None else t
                expect[ip] = (t.to_pydatetime(), len(users), len(g))
                break
    got = {r["client_ip"]: (r["window_start"], r["users_in_window"], r["total_failures"])
           for r in jobs.password_spray_suspects(spark, sf01).collect()}
    assert got == expect


def test_lineage_closure_brute_force(spark):
    def obj(names):
        return "[" + ",".join(f'{{"objectName":"{n}"}}' for n in names) + "]"
    # Made-up lineage: a chain, a shortcut and a cycle.
    rows = [("q1", ["A"], ["B"]), ("q2", ["B"], ["C"]), ("q3", ["A"], ["C"]), ("q4", ["C"], ["A"]),
            ("q5", ["D"], ["D"]), ("q6", ["E"], "bad")]
    acc = table(spark, "access_history", [
        {"query_id": q, "query_start_time": ts("2024-01-01 00:00:00"), "base_objects_accessed": obj(b),
         "direct_objects_accessed": "[]", "objects_modified": m if isinstance(m, str) else obj(m)}
        for q, b, m in rows])
    got = {(r["target"], r["ancestor"]): r["depth"] for r in access.table_lineage_closure(acc).collect()}
    edges = {("A", "B"), ("B", "C"), ("A", "C"), ("C", "A")}
    want = {}
    for target in {t for _, t in edges}:
        frontier, seen, depth = {target}, set(), 0
        while frontier:
            depth += 1
            nxt = {s for s, t in edges if t in frontier}
            for n in nxt:
                if (target, n) not in want:
                    want[(target, n)] = depth
            frontier = {n for n in nxt if n not in seen}
            seen |= nxt
    assert got == want


def test_approximations_within_bounds(spark, sf01):
    approx = {tuple(r[:3]): (r["readers"], r["approx_reads"])
              for r in jobs.approx_distinct_readers_per_table(spark, sf01).collect()}
    from costlens.plans.model import UsageModel
    m = UsageModel.from_dir(spark, sf01)
    exact = (m.accessed_objects.select("query_id", *[F.trim(c).alias(c) for c in
                                                      ["database_name", "schema_name", "table_name"]])
             .join(m.staged_queries.select("query_id", "user_name"), "query_id")
             .groupBy("database_name", "schema_name", "table_name")
             .agg(F.count_distinct("user_name").alias("u"), F.count_distinct("query_id").alias("q")).collect())
    assert len(exact) == len(approx)
    for r in exact:
        readers, reads = approx[tuple(r[:3])]
        assert abs(readers - r["u"]) <= 0.05 * r["u"] and abs(reads - r["q"]) <= 0.05 * r["q"]
    q = spark.read.parquet(f"{sf01}/query_history.parquet").dropDuplicates(["query_id"]).where(
        "warehouse_name IS NOT NULL AND end_time IS NOT NULL").toPandas()
    for r in jobs.elapsed_quantiles_per_warehouse(spark, sf01).collect():
        vals = sorted(q[q.warehouse_name == r["warehouse_name"]].total_elapsed_time)
        n = len(vals)
        assert r["query_count"] == n
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - target) <= 0.01 * n + 1 for k in ranks)


def test_inactive_users_and_late_reads(spark):
    users = table(spark, "catalog_users", [
        {"user_id": 1, "name": "OLD", "created_on": ts("2023-01-01 00:00:00"), "login_name": "o"},
        {"user_id": 2, "name": "NEW", "created_on": ts("2023-01-01 00:00:00"), "login_name": "n"},
        {"user_id": 3, "name": "GONE", "created_on": ts("2023-01-01 00:00:00"), "login_name": "g",
         "deleted_on": ts("2023-06-01 00:00:00")},
        {"user_id": 4, "name": "LOGIN", "created_on": ts("2023-01-01 00:00:00"), "login_name": "l"},
    ])
    qs = table(spark, "query_history", [
        query("1", "2024-01-01 00:00:00", "2024-01-01 00:01:00", user_name="OLD"),
        query("2", "2024-03-01 00:00:00", "2024-03-01 00:01:00", user_name="NEW")])
    logins = table(spark, "login_history", [
        {"event_id": 1, "event_timestamp": ts("2024-02-20 00:00:00"), "user_name": "LOGIN", "is_success": "YES"}])
    got = {r["name"]: r for r in security.inactive_users(users, qs, logins).collect()}
    assert set(got) == {"OLD"} and got["OLD"]["last_query"] == ts("2024-01-01 00:00:00")
