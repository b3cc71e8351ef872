"""Staging: the new statements, their access records and the objects they read.

A statement is staged when it finished after the load mark and the access log
holds at least one record for it.  Statements are deduplicated by ``query_id``
(rows sharing a query id are copies) and the access log is only used as an
existence test, so several access rows never multiply a statement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions import columns as C
from costlens.functions.json import flatten_objects
from costlens.plans.params import INITIAL_MARK
from costlens.sources.schemas import ACCESS_HISTORY, QUERY_HISTORY

QUERY_COLUMNS = [f.name for f in QUERY_HISTORY.fields]
ACCESS_COLUMNS = [f.name for f in ACCESS_HISTORY.fields]


def extract_after(queries: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Rows with ``end_time`` strictly after the mark; NULL ``end_time`` excluded.

    The comparison with a literal is pushed into the Parquet scan.
    """
    m = mark or INITIAL_MARK
    return queries.where(F.col("end_time") > F.lit(m))


def incremental_extract(queries: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Statements newer than the mark, one row per ``query_id``."""
    return extract_after(queries, mark).dropDuplicates(["query_id"])


def stage_queries(queries: DataFrame, access: DataFrame, mark: dt.datetime | None = None) -> DataFrame:
    """New statements that have at least one access record, every column, one per query.

    Repeats go after the join, whose shuffle already brings them together, so whole rows aren't sorted before it.
    """
    ids = access.select("query_id")
    return (extract_after(queries, mark)
            .join(ids, "query_id", "left_semi")
            .dropDuplicates(["query_id"])
            .select(*QUERY_COLUMNS, *[c for c in queries.columns if c not in QUERY_COLUMNS]))


def stage_access(access: DataFrame, queries: DataFrame, mark: dt.datetime | None = None) -> DataFrame:
    """Access records of staged statements, six columns, unknown statements dropped.

    An access row of a staged statement is exactly an access row whose query
    finished after the mark, so one semi join against the statement ids does it.
    """
    ids = extract_after(queries, mark).select("query_id")
    return access.select(*ACCESS_COLUMNS).join(ids, "query_id", "left_semi")


def accessed_objects(staged_access: DataFrame) -> DataFrame:
    """One row per base object of each staged access record.

    Elements without an ``objectName`` key (case-sensitive) are skipped; the
    name is split on every dot into parts 1 to 3 with double quotes removed.
    Repeated elements and repeated access rows stay repeated.
    """
    flat = flatten_objects(staged_access.select("query_id", "base_objects_accessed"),
                           "base_objects_accessed")
    name = F.col("obj.objectName")
    db, sch, tbl = C.split_object_name(name)
    return (flat.where(name.isNotNull())
                .select("query_id", db.alias("database_name"), sch.alias("schema_name"),
                        tbl.alias("table_name")))


def trimmed_objects(objects: DataFrame) -> DataFrame:
    """Object parts trimmed of spaces, blank as 'N/A' (the mart's table key)."""
    return objects.select(
        "query_id",
        C.trimmed_or_na("database_name").alias("database_name"),
        C.trimmed_or_na("schema_name").alias("schema_name"),
        C.trimmed_or_na("table_name").alias("table_name"),
    )


def tables_per_query(objects: DataFrame) -> DataFrame:
    """Distinct qualified (trimmed) tables per statement."""
    return (trimmed_objects(objects)
            .groupBy("query_id")
            .agg(F.count_distinct("database_name", "schema_name", "table_name")
                 .cast("long").alias("table_count")))


class Staged:
    """Staged statements, access records and objects of one run, built once."""

    def __init__(self, queries: DataFrame, access: DataFrame, mark: dt.datetime | None = None):
        self.queries = stage_queries(queries, access, mark)
        self.access = stage_access(access, queries, mark)
        self.objects = accessed_objects(self.access)

    @classmethod
    def of(cls, queries: DataFrame, access: DataFrame, objects: DataFrame) -> "Staged":
        """Wrap already staged statements, access records and objects."""
        s = cls.__new__(cls)
        s.queries, s.access, s.objects = queries, access, objects
        return s
