"""Reports over the access log and the table catalog.

Object names come from the JSON lists of the access log, parsed with a schema
naming only the fields read.  The lineage closure is a breadth-first fixed
point: each round extends only the pairs found in the previous round and keeps
the ones not seen before, so it stops after as many rounds as the longest
shortest path, and each round is one distributed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions import columns as C
from costlens.functions.json import OBJECT_WITH_COLUMNS, OBJECT_WITH_IDS, flatten_objects, object_names
from costlens.operators.checks import union_all
from costlens.plans.dimensions import latest_tables
from costlens.plans.params import checkpoint_dir
from costlens.sources.schemas import ACCESS_HISTORY

ACCESS_COLUMNS = [f.name for f in ACCESS_HISTORY.fields]
#: Access records that one task turns into a row per column, some hundred thousand rows.
RECORDS_PER_PART = 50_000
JSON_COLUMNS = ["direct_objects_accessed", "base_objects_accessed", "objects_modified"]


def distinct_access(access: DataFrame) -> DataFrame:
    return access.select(*ACCESS_COLUMNS).distinct()


def _split_trimmed(name: F.Column, prefix: str = "") -> list[F.Column]:
    db, sch, tbl = C.split_object_name(name)
    return [F.trim(db).alias(prefix + "database_name"), F.trim(sch).alias(prefix + "schema_name"),
            F.trim(tbl).alias(prefix + "table_name")]


def _objects_of(access: DataFrame, json_col: str) -> DataFrame:
    flat = flatten_objects(access.select("query_id", "query_start_time", json_col), json_col)
    name = F.col("obj.objectName")
    return flat.where(name.isNotNull()).select("query_id", "query_start_time", *_split_trimmed(name))


def unused_tables(catalog: DataFrame, access: DataFrame, staged_objects: DataFrame) -> DataFrame:
    """Current catalogued tables and views that no statement read."""
    cat = latest_tables(catalog).where(F.col("deleted").isNull())
    read_base = staged_objects.select(F.trim("database_name").alias("_d"), F.trim("schema_name").alias("_s"),
                                      F.trim("table_name").alias("_t"))
    read_direct = _objects_of(access, "direct_objects_accessed").select(
        F.col("database_name").alias("_d"), F.col("schema_name").alias("_s"), F.col("table_name").alias("_t"))
    read = read_base.unionByName(read_direct).distinct()
    cond = ((F.trim(cat["table_catalog"]) == read["_d"]) & (F.trim(cat["table_schema"]) == read["_s"])
            & (F.trim(cat["table_name"]) == read["_t"]))
    return cat.join(read, cond, "left_anti").select(
        "table_catalog", "table_schema", "table_name", "table_owner", "table_type", "row_count", "bytes",
        "last_altered")


def uncatalogued_objects(catalog: DataFrame, access: DataFrame) -> DataFrame:
    """Objects read that the catalog never listed, in any incarnation."""
    objs = _objects_of(distinct_access(access), "base_objects_accessed")
    known = catalog.select(F.col("table_catalog").alias("database_name"), F.col("table_schema").alias("schema_name"),
                           "table_name").distinct()
    return (objs.join(known, ["database_name", "schema_name", "table_name"], "left_anti")
            .groupBy("database_name", "schema_name", "table_name")
            .agg(F.count_distinct("query_id").alias("reads"), F.min("query_start_time").alias("first_read"),
                 F.max("query_start_time").alias("last_read")))


def dealt_by_statement(access: DataFrame) -> DataFrame:
    """The access records, those of a statement together, in parts of bounded size.

    A record names many columns.  Steps that make a row of each and then group them per
    statement take place within such a part, so they shuffle nothing and their memory doesn't grow with the log.
    """
    parts = -(-access.count() // RECORDS_PER_PART)
    return access.repartition(max(parts, access.sparkSession.sparkContext.defaultParallelism), "query_id")


def column_usage(access: DataFrame) -> DataFrame:
    """Reads per column of each object, by statements and distinct users."""
    records = dealt_by_statement(access.select("query_id", "query_start_time", "user_name", "base_objects_accessed"))
    flat = flatten_objects(records, "base_objects_accessed", element=OBJECT_WITH_COLUMNS)
    cols = (flat.where(F.col("obj.objectName").isNotNull())
            .select("query_id", "query_start_time", "user_name", F.col("obj.objectName").alias("object_name"),
                    F.explode("obj.columns.columnName").alias("column_name"))
            .where(F.col("column_name").isNotNull()))
    column = ["object_name", "column_name"]
    by_statement = (cols.groupBy("query_id", *column).agg(F.max("query_start_time").alias("last_read"))
                    .groupBy(*column).agg(F.count("query_id").alias("query_count"), F.max("last_read").alias("last_read")))
    by_user = cols.select(*column, "user_name").distinct().groupBy(*column).agg(F.count("user_name").alias("user_count"))
    return by_statement.join(by_user, column).select(*column, "query_count", "user_count", "last_read")


def lineage_edges(access: DataFrame) -> DataFrame:
    """(query, source, target) of each access record: each object read times each object written."""
    return (access.select("query_id", "query_start_time",
                          F.explode(object_names("base_objects_accessed")).alias("source"),
                          object_names("objects_modified").alias("_targets"))
            .select("query_id", "query_start_time", "source", F.explode("_targets").alias("target"))
            .where(F.col("source") != F.col("target")))


def table_lineage_edges(access: DataFrame) -> DataFrame:
    return (lineage_edges(access).groupBy("source", "target")
            .agg(F.count_distinct("query_id").alias("query_count"),
                 F.min("query_start_time").alias("first_seen"), F.max("query_start_time").alias("last_seen")))


def lineage_closure(edges: DataFrame) -> DataFrame:
    """All (target, ancestor) pairs joined by a directed path, with the fewest edges.

    ``edges`` has columns ``source`` and ``target``.  Each round joins the
    previous round's new pairs with the edges and keeps the pairs never seen;
    the loop ends when a round finds none.  Rounds are cut from their lineage
    with reliable checkpoints when the session names a checkpoint folder.
    """
    spark = edges.sparkSession
    if checkpoint_dir(spark) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    can_checkpoint = bool(spark.sparkContext.getCheckpointDir())
    e = edges.select("source", "target").distinct()
    e = e.checkpoint() if can_checkpoint else e.cache()
    found = e.select("target", F.col("source").alias("ancestor"), F.lit(1).alias("depth"))
    found = found.checkpoint() if can_checkpoint else found.cache()
    frontier = found
    depth = 1
    while True:
        depth += 1
        step = (frontier.select(F.col("ancestor").alias("_mid"), "target")
                .join(e.select(F.col("target").alias("_mid"), F.col("source").alias("ancestor")), "_mid")
                .select("target", "ancestor").distinct())
        new = step.join(found.select("target", "ancestor"), ["target", "ancestor"], "left_anti") \
                  .withColumn("depth", F.lit(depth))
        new = new.checkpoint() if can_checkpoint else new.cache()
        if new.isEmpty():
            break
        found = found.unionByName(new)
        found = found.checkpoint() if can_checkpoint else found.cache()
        frontier = new
    return found.select("target", "ancestor", F.col("depth").cast("int"))


def table_lineage_closure(access: DataFrame) -> DataFrame:
    return lineage_closure(lineage_edges(access).select("source", "target"))


def table_change_impact(access: DataFrame) -> DataFrame:
    """Per object read: the tables built from it, directly or not, and who reads any of them.

    Most objects of a warehouse feed the same tables as many others.  Readers of
    those tables are therefore found once per set of tables, and per object only the
    readers that read none of them are added.
    """
    objects = F.explode(F.array_distinct(object_names("base_objects_accessed"))).alias("object_name")
    last = access.select("query_start_time", objects).groupBy("object_name").agg(F.max("query_start_time").alias("last_read"))
    reads = (access.select(F.explode(F.array(F.struct(F.lit("query").alias("kind"), F.col("query_id").alias("reader")),
                                             F.struct(F.lit("user").alias("kind"), F.col("user_name").alias("reader")))).alias("r"), objects)
             .select("object_name", "r.*").where("reader IS NOT NULL"))

    downstream = (table_lineage_closure(access).withColumnRenamed("ancestor", "object_name")
                  .join(last.select("object_name"), "object_name", "left_semi"))
    other = F.col("target") != F.col("object_name")
    sizes = downstream.groupBy("object_name").agg(
        F.count_if(other).alias("downstream_count"), F.max(F.when(other, F.col("depth"))).alias("max_depth"),
        F.sha2(F.to_json(F.sort_array(F.collect_set("target"))), 256).alias("fed"))
    feeds = sizes.select("object_name", "fed")
    tables = downstream.join(feeds, "object_name").select("fed", F.col("target").alias("object_name")).distinct()

    # Readers of a set of tables; then those of an object that read nothing of the set it feeds.
    of_fed = reads.join(tables, "object_name").select("fed", "kind", "reader").distinct()
    only_own = reads.join(feeds, "object_name", "left").join(of_fed, ["fed", "kind", "reader"], "left_anti").distinct()
    count = lambda kind: F.count_if(F.col("kind") == kind)
    fed_counts = (of_fed.groupBy("fed").agg(count("query").alias("_fed_queries"), count("user").alias("_fed_users"))
                  .join(tables.join(last, "object_name").groupBy("fed").agg(F.max("last_read").alias("_fed_read")), "fed", "left"))
    own_counts = only_own.groupBy("object_name").agg(count("query").alias("_queries"), count("user").alias("_users"))
    return (last.join(sizes, "object_name", "left").join(own_counts, "object_name", "left").join(fed_counts, "fed", "left").fillna(0)
            .select("object_name", "downstream_count", "max_depth", (F.col("_queries") + F.col("_fed_queries")).alias("query_count"),
                    (F.col("_users") + F.col("_fed_users")).alias("user_count"), F.greatest("last_read", "_fed_read").alias("last_read")))


#: Owned objects: kind, catalog, owner column and the column that says when one was deleted.
OWNED = [("database", "catalog_databases", "database_owner", "deleted"), ("schema", "catalog_schemata", "schema_owner", "deleted"),
         ("table", "catalog_tables", "table_owner", "deleted"), ("tag", "catalog_tags", "tag_owner", "deleted"),
         ("role", "catalog_roles", "owner", "deleted_on"), ("user", "catalog_users", "owner", "deleted_on")]


def ownership_by_role(catalogs: dict[str, DataFrame]) -> DataFrame:
    """Objects that exist per owning role and kind, and whether the role still exists."""
    owned = [catalogs[name].where(F.col(deleted).isNull()).select(F.lit(kind).alias("object_kind"), F.col(owner).alias("owner"))
             for kind, name, owner, deleted in OWNED]
    latest = F.max_by("owner", F.struct("updated_on", "owner")).alias("owner")
    owned.append(catalogs["catalog_warehouses"].groupBy("name").agg(latest).select(F.lit("warehouse").alias("object_kind"), "owner"))
    counts = (union_all(owned).groupBy(C.first_non_blank("owner").alias("owner_role"), "object_kind")
              .agg(F.count("*").alias("object_count")))
    roles = catalogs["catalog_roles"].groupBy(F.col("name").alias("owner_role")).agg(F.bool_or(F.col("deleted_on").isNull()).alias("exists"))
    state = (F.when(F.col("owner_role") == C.NA, "none").when(F.col("exists"), "current").when(~F.col("exists"), "dropped")
             .otherwise("unknown"))
    return counts.join(roles, "owner_role", "left").select("owner_role", "object_kind", "object_count", state.alias("owner_state"))


def dropped_tables_still_read(catalog: DataFrame, staged_objects: DataFrame, staged: DataFrame) -> DataFrame:
    """Reads of a table after every incarnation of it was dropped."""
    reads = (staged_objects.select("query_id", F.trim("database_name").alias("database_name"),
                                   F.trim("schema_name").alias("schema_name"),
                                   F.trim("table_name").alias("table_name"))
             .distinct()
             .join(staged.select("query_id", "start_time"), "query_id"))
    inc = catalog.select(F.col("table_catalog").alias("database_name"), F.col("table_schema").alias("schema_name"),
                         "table_name", "created", "deleted")
    j = reads.join(inc, ["database_name", "schema_name", "table_name"])
    st = F.col("start_time")
    per_read = j.groupBy("query_id", "database_name", "schema_name", "table_name", "start_time").agg(
        F.bool_and(F.col("deleted").isNotNull()).alias("_all_dropped"),
        F.bool_or(F.col("deleted") <= st).alias("_dropped_before"),
        F.bool_or((F.col("created") <= st) & (st < F.col("deleted"))).alias("_live"),
        F.max("deleted").alias("_last_deleted"))
    late = per_read.where(F.col("_all_dropped") & F.col("_dropped_before") & ~F.coalesce("_live", F.lit(False)))
    return (late.groupBy(F.col("database_name").alias("table_catalog"), F.col("schema_name").alias("table_schema"),
                         "table_name")
            .agg(F.count_distinct("query_id").alias("late_reads"), F.max("_last_deleted").alias("last_deleted"),
                 F.max("start_time").alias("last_read")))


def access_json_quarantine(access: DataFrame) -> DataFrame:
    """Access rows whose object lists are non-NULL text that is not a JSON array."""
    bad = [F.when(F.col(c).isNotNull() & ~C.is_json_array(c), F.lit(c)) for c in JSON_COLUMNS]
    flagged = access.select("query_id", "query_start_time", F.filter(F.array(*bad), lambda x: x.isNotNull())
                            .alias("bad_columns"))
    return flagged.where(F.size("bad_columns") > 0)


def split_valid_access(access: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows) of the access log."""
    ok = F.lit(True)
    for c in JSON_COLUMNS:
        ok = ok & (F.col(c).isNull() | C.is_json_array(c))
    return access.where(ok), access_json_quarantine(access)


def column_access_log(access: DataFrame, queries: DataFrame) -> DataFrame:
    """Each read or written column of each statement, once, with its numeric ids.

    Only access records without a user name need the statement log, so only their ids are looked up there.
    """
    unnamed = access.where("user_name IS NULL").select("query_id")
    names = (queries.select("query_id", "user_name").join(unnamed, "query_id", "left_semi")
             .groupBy("query_id").agg(F.max("user_name").alias("_statement_user")))
    lists = F.array(*[F.struct(F.lit(kind).alias("access"), F.col(c).alias("objects"))
                      for kind, c in (("read", "base_objects_accessed"), ("write", "objects_modified"))])
    records = (dealt_by_statement(access.select("query_id", "query_start_time", "user_name", "base_objects_accessed", "objects_modified"))
               .join(names, "query_id", "left")
               .select("query_id", "query_start_time", F.coalesce("user_name", "_statement_user").alias("user_name"), F.inline(lists)))
    return (flatten_objects(records, "objects", element=OBJECT_WITH_IDS).where("obj.objectName IS NOT NULL")
            .withColumn("col", F.explode("obj.columns")).where("col.columnName IS NOT NULL")
            .select("query_id", "query_start_time", "user_name", "access",
                    F.col("obj.objectDomain").alias("object_domain"), F.col("obj.objectId").cast("long").alias("object_id"),
                    F.col("obj.objectName").alias("object_name"), F.col("col.columnId").cast("long").alias("column_id"),
                    F.col("col.columnName").alias("column_name"))
            .distinct())


def columns_per_query(access: DataFrame) -> DataFrame:
    """Number of distinct columns that each statement read."""
    objects = flatten_objects(access.select("query_id", "base_objects_accessed"), "base_objects_accessed",
                              element=OBJECT_WITH_COLUMNS)
    pairs = objects.select("query_id", F.col("obj.objectName").alias("_object"), F.explode("obj.columns.columnName").alias("_column"))
    return (pairs.where("_object IS NOT NULL AND _column IS NOT NULL").distinct()
            .groupBy("query_id").agg(F.count(F.lit(1)).alias("column_count")))
