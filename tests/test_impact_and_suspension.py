"""Change impact, ownership and auto-suspend times against hand-worked and brute-force results. All rows are made up."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from costlens.plans.access import OWNED, ownership_by_role, table_change_impact
from costlens.plans.activity import auto_suspend_simulation
from costlens.sources.readers import STAGING_VIEWS, UsageLog, register_views
from tests.builders import query, table, ts
from tests.compare import rows_shuffled


def _objects(*names):
    return json.dumps([{"objectName": n} for n in names])


def test_change_impact_follows_lineage(spark):
    # A feeds B, B feeds C, and C feeds A again; D is only read; E is only written.
    steps = [("q1", "ann", "A", "B"), ("q2", "bob", "B", "C"), ("q3", None, "C", "A"), ("q4", "ann", "D", None), ("q5", "cat", "C", None),
             ("q6", "dan", "D", "E")]
    rows = [{"query_id": q, "user_name": u, "query_start_time": ts(f"2025-01-0{q[1]}"), "base_objects_accessed": _objects(r),
             "objects_modified": _objects(*([w] if w else []))} for q, u, r, w in steps]
    rows += [rows[0], {"query_id": "q7", "user_name": "eve", "base_objects_accessed": "[{", "objects_modified": "[]"}]
    got = {r.object_name: tuple(r)[1:] for r in table_change_impact(table(spark, "access_history", rows)).collect()}
    cycle = (4, 3, ts("2025-01-05"))
    assert got == {"A": (2, 2, *cycle), "B": (2, 2, *cycle), "C": (2, 2, *cycle), "D": (1, 1, 2, 2, ts("2025-01-06"))}


def test_change_impact_equals_brute_force(spark):
    pick, rows, feeds, reads = random.Random(5), [], {}, []
    for i in range(150):
        read = pick.sample("ABCDEFGHIJ", pick.randint(0, 2))
        write = pick.sample("FGHIJ", 1) if i < 6 else []
        user, at = pick.choice(["ann", "bob", "cat", None]), ts(f"2025-01-{pick.randint(1, 28):02}")
        rows.append({"query_id": f"q{i % 140}", "user_name": user, "query_start_time": at, "base_objects_accessed": _objects(*read),
                     "objects_modified": _objects(*write)})
        reads += [(r, f"q{i % 140}", user, at) for r in read]
        for r in read:
            feeds.setdefault(r, set()).update(set(write) - {r})
    want = {}
    for name in {r[0] for r in reads}:
        depth, edge = {name: 0}, [name]
        for at in edge:
            for t in feeds.get(at, set()) - depth.keys():
                depth[t] = depth[at] + 1
                edge.append(t)
        hit = [r for r in reads if r[0] in depth]
        want[name] = (len(depth) - 1, max(depth.values()), len({r[1] for r in hit}), len({r[2] for r in hit} - {None}), max(r[3] for r in hit))
    got = {r.object_name: tuple(r)[1:] for r in table_change_impact(table(spark, "access_history", rows)).collect()}
    assert got == want


def test_change_impact_counts_readers_once_for_all_sources(spark):
    """Forty tables feed one that has 4,000 readers: these are joined once, not once per source."""
    rows = [{"query_id": f"w{i}", "query_start_time": ts("2025-01-01"), "base_objects_accessed": _objects(f"S{i}"), "objects_modified": _objects("T")}
            for i in range(40)]
    rows += [{"query_id": f"r{i}", "user_name": "ann", "query_start_time": ts("2025-01-02"), "base_objects_accessed": _objects("T"), "objects_modified": "[]"}
             for i in range(4000)]
    impact = table_change_impact(table(spark, "access_history", rows))
    assert {(r.object_name[0], r.query_count) for r in impact.collect()} == {("S", 4001), ("T", 4000)}
    assert rows_shuffled(impact) < 40_000


def test_owners(spark):
    rows = {name: [] for _, name, _, _ in OWNED}
    rows["catalog_roles"] = [{"name": "ADMIN", "owner": None}, {"name": "OLD", "owner": "ADMIN", "deleted_on": ts("2025-01-01")}]
    rows["catalog_tables"] = [{"table_owner": o} for o in ("OLD", "OLD", "admin", " ")] + [{"table_owner": "OLD", "deleted": ts("2025-01-01")}]
    rows["catalog_warehouses"] = [{"name": "W", "owner": "OLD", "updated_on": ts("2025-01-01")}, {"name": "W", "owner": "ADMIN", "updated_on": ts("2025-01-02")}]
    catalogs = {name: table(spark, name, r) for name, r in rows.items()}
    catalogs["catalog_users"] = catalogs["catalog_users"].withColumn("owner", F.lit(None).cast("string"))
    got = {tuple(r) for r in ownership_by_role(catalogs).collect()}
    assert got == {("N/A", "role", 1, "none"), ("OLD", "table", 2, "dropped"), ("admin", "table", 1, "unknown"), ("N/A", "table", 1, "none"),
                   ("ADMIN", "warehouse", 1, "current")}


def test_suspension_equals_a_replay(spark):
    pick, rows, spans = random.Random(2), [], []
    for i in range(120):
        start = pick.randrange(0, 5 * 3600, 20)
        spans.append((start, start + pick.choice([0, 20, 40, 700, 4000])))
        at = [f"2025-01-01 {s // 3600:02}:{s // 60 % 60:02}:{s % 60:02}" for s in spans[-1]]
        rows.append(query(f"q{i}", *at, warehouse_id=1))
    got = {r.suspend_seconds: r for r in auto_suspend_simulation(table(spark, "query_history", rows + rows[:9])).collect()}
    for wait in (60, 300, 600, 1800):
        starts, running, busy, end = 0, 0, 0, None
        for lo, hi in sorted(s for s in spans if s[0] < s[1]):
            if end is None or lo > end + wait:
                starts, running, busy, end = starts + 1, running + wait + hi - lo, busy + hi - lo, hi
            elif hi > end:
                running, busy, end = running + hi - end, busy + hi - max(lo, end), hi
        r = got[wait]
        assert (r.start_count, r.running_seconds, r.busy_seconds, r.idle_seconds) == (starts, running, busy, running - busy)


def test_staging_views_show_the_inputs(spark, sf001):
    register_views(UsageLog(spark, sf001))
    for view in ("database_stage_vw", "roles_stage_vw", "tags_stage_vw", "replication_usage_history_stage_vw"):
        given = spark.read.parquet(f"{sf001}/{STAGING_VIEWS[view]}.parquet")
        assert spark.table(view).select(given.columns).exceptAll(given).isEmpty() and spark.table(view).count() == given.count()
    assert spark.sql("select * from stage_storage_usage_history_stage_vw").where(F.lit(True)).count() == 0
