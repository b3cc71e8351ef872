"""Dimensions from a catalog and from statements: unused, uncatalogued and clashing members. All rows are made up."""

from __future__ import annotations

import hashlib

from costlens import jobs
from costlens.functions.columns import MISSING_TS
from costlens.plans.checks import check_not_null
from costlens.plans.dimensions import dim_database, dim_roles, dim_tags
from costlens.plans.model import UsageModel
from tests.builders import query, table, ts

RUN = ts("2025-03-01 00:00:00")


def _key(*values):
    return hashlib.md5("-".join(values).encode()).hexdigest()


def _staged(spark, **columns):
    n = len(next(iter(columns.values())))
    rows = [query(f"q{i}", "2025-01-01 10:00:00", "2025-01-01 10:01:00", **{c: v[i] for c, v in columns.items()}) for i in range(n)]
    return table(spark, "query_history", rows)


def test_databases(spark):
    catalog = table(spark, "catalog_databases", [
        {"database_id": 1, "database_name": "SALES", "database_owner": "OLD", "created": ts("2024-01-01"), "last_altered": ts("2024-01-02")},
        {"database_id": 2, "database_name": "SALES", "database_owner": "NEW", "created": ts("2024-02-01"), "last_altered": ts("2024-02-02")},
        {"database_id": 3, "database_name": "UNUSED", "comment": " ", "created": ts("2024-01-01"), "deleted": ts("2024-03-01")},
        {"database_id": 4, "database_name": " PADDED ", "database_owner": "P", "created": ts("2024-01-01")}])
    staged = _staged(spark, database_name=["SALES", " SALES ", "TEMP", None, "  ", "PADDED", "sales"])
    got = {r.database_name: r for r in dim_database(catalog, staged, RUN).collect()}
    assert set(got) == {"SALES", "UNUSED", "PADDED", "TEMP", "N/A", "sales"}
    assert {n: r.database_owner for n, r in got.items()} == {"SALES": "NEW", "UNUSED": "N/A", "PADDED": "P", "TEMP": "N/A", "N/A": "N/A", "sales": "N/A"}
    assert (got["UNUSED"].deleted, got["TEMP"].created, got["SALES"].database_id) == (ts("2024-03-01"), MISSING_TS, _key("SALES"))


def test_roles(spark):
    catalog = table(spark, "catalog_roles", [
        {"name": "ANALYST", "owner": "OLD", "created_on": ts("2024-01-01")}, {"name": "ANALYST", "owner": "NEW", "created_on": ts("2024-02-01")},
        {"name": "analyst", "owner": "LOWER", "created_on": ts("2024-01-01")}, {"name": "N/A", "owner": "LISTED", "created_on": ts("2024-01-01")}])
    got = {r.name: r for r in dim_roles(catalog, _staged(spark, role_name=["ANALYST", "", None, "GHOST"]), RUN).collect()}
    assert {n: r.owner for n, r in got.items()} == {"ANALYST": "NEW", "analyst": "LOWER", "N/A": "LISTED", "GHOST": "N/A"}
    assert (got["GHOST"].created_on, got["GHOST"].roles_id, got["GHOST"].createdts) == (MISSING_TS, _key("GHOST"), RUN)


def test_tags(spark):
    catalog = table(spark, "catalog_tags", [
        {"tag_id": 1, "tag_name": "etl", "tag_schema": "S", "tag_database": "D", "tag_owner": "A", "last_altered": ts("2024-01-01")},
        {"tag_id": 2, "tag_name": "etl", "tag_schema": "T", "tag_database": "D", "tag_owner": "B", "last_altered": ts("2024-01-01")}])
    staged = _staged(spark, query_tag=["etl", "etl", "", None], database_name=["D", "E", "D", "D"], schema_name=["S", "S", "S", "S"])
    got = {(r.tag_name, r.tag_database, r.tag_schema): r.tag_owner for r in dim_tags(catalog, staged, RUN).collect()}
    assert got == {("etl", "D", "S"): "A", ("etl", "D", "T"): "B", ("etl", "E", "S"): "N/A", ("N/A", "D", "S"): "N/A"}


def test_null_counts_of_all_asserted_columns(spark, sf001):
    rows = jobs.check_not_null_star(spark, sf001).collect()
    assert len(rows) == len({(r.model, r.column_name) for r in rows}) == 129
    history = UsageModel.from_dir(spark, sf001).dims.get("access_history")
    nulls = {r.column_name: r.null_rows for r in rows if r.model == "dim_access_history"}
    assert nulls["base_objects_accessed"] == history.where("base_objects_accessed is null").count()
    assert check_not_null({"cost_per_query": spark.createDataFrame([], "query_id string")}).first().null_rows == 0
