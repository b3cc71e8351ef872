"""The eleven dimensions of the usage mart.

Each dimension reconciles a catalog with the members that statements actually
used: the newest catalog version per name, full outer joined with the distinct
observed values, so unused catalog members stay and uncatalogued members are
inferred with default attributes.  Observed values are reduced to one row per
join key *before* the join, which keeps the join input small and removes the
key skew of busy users and warehouses.  Every dimension starts with a hash key
and ends with the audit columns ``createdts`` and ``updateddts``.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions import columns as C
from costlens.functions.columns import NA, first_non_blank, missing_ts, na, surrogate_key, zero
from costlens.operators.windows import first_per_key, latest_per_key
from costlens.plans.staging import Staged
from costlens.sources.readers import UsageLog

NO_ERROR = ("-", "0", "Not Available")


def with_audit(df: DataFrame, key_name: str, key_cols: list[str], cols: list[str | Column],
               run_ts: dt.datetime, after: list[str] | None = None) -> DataFrame:
    ts = F.lit(run_ts).cast("timestamp")
    return df.select(surrogate_key(*key_cols).alias(key_name), *cols,
                     ts.alias("createdts"), ts.alias("updateddts"), *(after or []))


def _latest_query_first() -> list[Column]:
    return [F.col("start_time").desc_nulls_last(), F.col("query_id").desc_nulls_last()]


def dim_access_history(staged_access: DataFrame, staged_queries: DataFrame,
                       run_ts: dt.datetime, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per statement's access record; ``extra`` columns are taken from the statement."""
    extra = extra or {}
    q = staged_queries.select("query_id", F.col("user_name").alias("_q_user"), *[c.alias(n) for n, c in extra.items()])
    rows = (staged_access.join(q, "query_id")
            .select("query_id", missing_ts("query_start_time").alias("query_start_time"),
                    F.coalesce("user_name", "_q_user").alias("user_name"),
                    "direct_objects_accessed", "base_objects_accessed", "objects_modified", *extra))
    one = first_per_key(rows, ["query_id"], [
        F.col("user_name").isNull().asc(), F.col("base_objects_accessed").desc_nulls_last(),
        F.col("direct_objects_accessed").desc_nulls_last(), F.col("objects_modified").desc_nulls_last(),
        F.col("query_start_time").desc()])
    return with_audit(one, "access_history_id", ["query_id"],
                      ["query_id", "query_start_time", "user_name", "direct_objects_accessed",
                       "base_objects_accessed", "objects_modified"], run_ts, list(extra))


def _known_first(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: a catalogued member, the newest, before one that only statements name.

    Names can become equal once blanks are filled and outer spaces are gone.
    """
    return first_per_key(rows, keys, [F.col("_known").desc()]).drop("_known")


def dim_database(catalog: DataFrame, staged_queries: DataFrame, run_ts: dt.datetime) -> DataFrame:
    cat = latest_per_key(catalog, ["database_name"], "last_altered")
    obs = staged_queries.select(C.trimmed_or_na("database_name").alias("_obs")).distinct()
    j = cat.join(obs, cat["database_name"] == obs["_obs"], "full")
    rows = j.select(
        first_non_blank(F.trim(cat["database_name"]), "_obs").alias("database_name"),
        na("database_owner").alias("database_owner"), na("is_transient").alias("is_transient"),
        na("comment").alias("comment"), missing_ts("created").alias("created"),
        missing_ts("last_altered").alias("last_altered"), missing_ts("deleted").alias("deleted"),
        F.struct(cat["database_name"].isNotNull(), "created", "database_owner").alias("_known"))
    rows = _known_first(rows, ["database_name"])
    return with_audit(rows, "database_id", ["database_name"], rows.columns, run_ts)


def dim_error(error_codes: DataFrame, staged_queries: DataFrame, run_ts: dt.datetime) -> DataFrame:
    spark = error_codes.sparkSession
    lookup = error_codes.select("error_type", "error_code", "description").dropDuplicates(["error_code"])
    no_error = spark.createDataFrame([NO_ERROR], "error_type string, error_code string, description string")
    lookup = lookup.unionByName(no_error).dropDuplicates(["error_code"])
    obs = first_per_key(
        staged_queries.select(F.coalesce("error_code", F.lit("0")).alias("_code"),
                              F.col("error_message").alias("_msg"), "start_time", "query_id"),
        ["_code"], _latest_query_first()).select("_code", "_msg")
    j = lookup.join(obs, lookup["error_code"] == obs["_code"], "full")
    rows = j.select(na("error_type").alias("error_type"),
                    F.coalesce("error_code", "_code").alias("error_code"),
                    first_non_blank("description", "_msg").alias("description"))
    return with_audit(rows, "error_id", ["error_code"], rows.columns, run_ts)


LOGIN_TEXT = ["event_type", "client_ip", "reported_client_type", "reported_client_version",
              "first_authentication_factor", "second_authentication_factor", "is_success"]


def dim_login_history(login_history: DataFrame, sessions: DataFrame, run_ts: dt.datetime) -> DataFrame:
    obs = (sessions.where(F.col("login_event_id").isNotNull())
           .groupBy(F.col("login_event_id").alias("_eid"))
           .agg(F.min("user_name").alias("_s_user")))
    logs = login_history.dropDuplicates(["event_id"])
    j = logs.join(obs, logs["event_id"] == obs["_eid"], "full")
    rows = j.select(
        missing_ts("event_timestamp").alias("event_timestamp"),
        F.coalesce("event_id", "_eid").alias("event_id"),
        na("event_type").alias("event_type"),
        F.coalesce(F.col("user_name"), F.col("_s_user"), F.lit(NA)).alias("user_name"),
        *[na(c).alias(c) for c in LOGIN_TEXT[1:]],
        zero("error_code").cast("long").alias("error_code"), na("error_message").alias("error_message"),
        "related_event_id", na("connection").alias("connection"))
    return with_audit(rows, "login_history_id", ["event_id"], rows.columns, run_ts)


def dim_roles(catalog: DataFrame, staged_queries: DataFrame, run_ts: dt.datetime) -> DataFrame:
    cat = latest_per_key(catalog, ["name"], "created_on")
    obs = staged_queries.select(first_non_blank("role_name").alias("_obs")).distinct()
    j = cat.join(obs, cat["name"] == obs["_obs"], "full")
    rows = j.select(missing_ts("created_on").alias("created_on"), missing_ts("deleted_on").alias("deleted_on"),
                    first_non_blank(cat["name"], "_obs").alias("name"),
                    na("comment").alias("comment"), na("owner").alias("owner"),
                    F.struct(cat["name"].isNotNull(), "created_on", "owner").alias("_known"))
    rows = _known_first(rows, ["name"])
    return with_audit(rows, "roles_id", ["name"], rows.columns, run_ts)


SCHEMA_TEXT = ["schema_owner", "is_transient", "is_managed_access", "default_character_set_catalog",
               "default_character_set_schema", "default_character_set_name", "sql_path"]


def dim_schema(catalog: DataFrame, staged_queries: DataFrame, run_ts: dt.datetime) -> DataFrame:
    cat = latest_per_key(catalog, ["catalog_name", "schema_name"], "last_altered", ["schema_id"])
    obs = staged_queries.select(F.col("database_name").alias("_db"),
                                F.col("schema_name").alias("_sch")).distinct()
    j = cat.join(obs, (cat["catalog_name"] == obs["_db"]) & (cat["schema_name"] == obs["_sch"]), "full")
    rows = j.select(
        first_non_blank(cat["catalog_name"], "_db").alias("catalog_name"),
        first_non_blank(cat["schema_name"], "_sch").alias("schema_name"),
        *[na(c).alias(c) for c in SCHEMA_TEXT],
        missing_ts("created").alias("created"), missing_ts("last_altered").alias("last_altered"),
        na("comment").alias("comment"), missing_ts("deleted").alias("deleted"),
        F.col("schema_id").isNotNull().alias("_in_catalog"))
    rows = first_per_key(rows, ["catalog_name", "schema_name"], [F.col("_in_catalog").desc()]).drop("_in_catalog")
    return with_audit(rows, "schema_id", ["catalog_name", "schema_name"], rows.columns, run_ts)


SESSION_KEPT = ["login_event_id", "client_application_version", "client_application_id",
                "client_environment", "client_build_id", "client_version"]


def dim_sessions(sessions: DataFrame, staged_queries: DataFrame, run_ts: dt.datetime) -> DataFrame:
    cat = sessions.dropDuplicates(["session_id"])
    obs = first_per_key(staged_queries.select(F.col("session_id").alias("_sid"),
                                              F.col("user_name").alias("_q_user"), "start_time", "query_id"),
                        ["_sid"], _latest_query_first()).select("_sid", "_q_user")
    j = cat.join(obs, cat["session_id"] == obs["_sid"], "full")
    rows = j.select(
        F.coalesce("session_id", "_sid", F.lit(0)).cast("long").alias("session_id"),
        F.coalesce(F.col("user_name"), F.col("_q_user"), F.lit(NA)).alias("user_name"),
        missing_ts("created_on").alias("created_on"),
        na("authentication_method").alias("authentication_method"),
        *SESSION_KEPT)
    return with_audit(rows, "combined_session_id", ["session_id"], rows.columns, run_ts)


def table_key(db: str | Column, sch: str | Column, tbl: str | Column) -> list[Column]:
    return [C.trimmed_or_na(db), C.trimmed_or_na(sch), C.trimmed_or_na(tbl)]


def latest_tables(catalog: DataFrame) -> DataFrame:
    """Newest catalog version per (database, schema, table); dropped tables stay."""
    return latest_per_key(catalog, ["table_catalog", "table_schema", "table_name"], "last_altered",
                          ["table_id"])


def dim_table(catalog: DataFrame, objects: DataFrame, run_ts: dt.datetime) -> DataFrame:
    cat = latest_tables(catalog)
    kc = table_key("table_catalog", "table_schema", "table_name")
    cat = cat.select("*", kc[0].alias("_kc"), kc[1].alias("_ks"), kc[2].alias("_kt"))
    ko = table_key("database_name", "schema_name", "table_name")
    obs = (objects.groupBy(ko[0].alias("_oc"), ko[1].alias("_os"), ko[2].alias("_ot"))
           .agg(F.min("database_name").alias("_odb"), F.min("schema_name").alias("_osch"),
                F.min("table_name").alias("_otbl")))
    j = cat.join(obs, (cat["_kc"] == obs["_oc"]) & (cat["_ks"] == obs["_os"]) & (cat["_kt"] == obs["_ot"]),
                 "full")
    rows = j.select(
        first_non_blank("_odb", cat["table_catalog"]).alias("table_catalog"),
        first_non_blank("_osch", cat["table_schema"]).alias("table_schema"),
        first_non_blank(cat["table_name"], "_otbl").alias("table_name"),
        na("table_owner").alias("table_owner"), na("table_type").alias("table_type"),
        zero("row_count").cast("long").alias("row_count"),
        missing_ts("created").alias("created"), missing_ts("deleted").alias("deleted"),
        F.col("table_id").isNotNull().alias("_in_catalog"), F.col("last_altered").alias("_la"),
        F.col("table_id").alias("_tid"))
    rows = first_per_key(rows, ["table_catalog", "table_schema", "table_name"],
                         [F.col("_in_catalog").desc(), F.col("_la").desc_nulls_first(),
                          F.col("_tid").desc_nulls_last()]).drop("_in_catalog", "_la", "_tid")
    return with_audit(rows, "table_id", ["table_catalog", "table_schema", "table_name"], rows.columns, run_ts)


def dim_tags(catalog: DataFrame, staged_queries: DataFrame, run_ts: dt.datetime) -> DataFrame:
    cat = latest_per_key(catalog, ["tag_name", "tag_database", "tag_schema"], "last_altered")
    obs = staged_queries.select(first_non_blank("query_tag").alias("_tag"),
                                first_non_blank("database_name").alias("_db"),
                                first_non_blank("schema_name").alias("_sch")).distinct()
    j = cat.join(obs, (cat["tag_name"] == obs["_tag"]) & (cat["tag_database"] == obs["_db"])
                 & (cat["tag_schema"] == obs["_sch"]), "full")
    rows = j.select(
        first_non_blank(cat["tag_name"], "_tag").alias("tag_name"),
        first_non_blank(cat["tag_schema"], "_sch").alias("tag_schema"),
        first_non_blank(cat["tag_database"], "_db").alias("tag_database"),
        na("tag_owner").alias("tag_owner"), na("tag_comment").alias("tag_comment"),
        missing_ts("created").alias("created"), missing_ts("last_altered").alias("last_altered"),
        missing_ts("deleted").alias("deleted"), na("allowed_values").alias("allowed_values"),
        F.struct(cat["tag_name"].isNotNull(), "created", "tag_owner").alias("_known"))
    rows = _known_first(rows, ["tag_name", "tag_database", "tag_schema"])
    return with_audit(rows, "tags_id", ["tag_name", "tag_database", "tag_schema"], rows.columns, run_ts)


def latest_users(catalog: DataFrame) -> DataFrame:
    return latest_per_key(catalog, ["name"], "created_on", ["user_id"])


def dim_users(catalog: DataFrame, staged_queries: DataFrame, run_ts: dt.datetime) -> DataFrame:
    cat = latest_users(catalog)
    obs = staged_queries.select(F.col("user_name").alias("_obs")).distinct()
    j = cat.join(obs, cat["name"] == obs["_obs"], "full")
    rows = j.select(
        first_non_blank(cat["name"], "_obs").alias("name"),
        missing_ts("created_on").alias("created_on"), missing_ts("deleted_on").alias("deleted_on"),
        na("login_name").alias("login_name"), na("email").alias("email"), "has_password",
        na("default_role").alias("default_role"), missing_ts("expires_at").alias("expires_at"),
        na("display_name").alias("display_name"), F.col("user_id").isNotNull().alias("_in_catalog"))
    rows = first_per_key(rows, ["name"], [F.col("_in_catalog").desc()]).drop("_in_catalog")
    return with_audit(rows, "combined_users_id", ["name"], rows.columns, run_ts)


def latest_warehouses(listing: DataFrame) -> DataFrame:
    renamed = (listing.withColumnRenamed("name", "warehouse_name")
               .withColumnRenamed("size", "warehouse_size").withColumnRenamed("type", "warehouse_type"))
    return latest_per_key(renamed, ["warehouse_name"], "updated_on", [
        "uuid", "state", "min_cluster_count", "max_cluster_count", "auto_suspend", "auto_resume", "owner",
        "warehouse_size", "warehouse_type"])


def dim_warehouse(listing: DataFrame, staged_queries: DataFrame, run_ts: dt.datetime) -> DataFrame:
    cat = latest_warehouses(listing)
    obs = first_per_key(
        staged_queries.select(first_non_blank("warehouse_name").alias("_wh"),
                              F.col("warehouse_size").alias("_size"),
                              F.col("warehouse_type").alias("_type"), "start_time", "query_id"),
        ["_wh"], _latest_query_first()).select("_wh", "_size", "_type")
    j = cat.join(obs, cat["warehouse_name"] == obs["_wh"], "full")
    rows = j.select(
        first_non_blank(cat["warehouse_name"], "_wh").alias("warehouse_name"),
        zero("min_cluster_count").cast("long").alias("min_cluster_count"),
        zero("max_cluster_count").cast("long").alias("max_cluster_count"),
        "auto_suspend", "auto_resume", "uuid", na("owner").alias("owner"), "state",
        F.coalesce(cat["warehouse_size"], F.col("_size")).alias("warehouse_size"),
        F.coalesce(cat["warehouse_type"], F.col("_type")).alias("warehouse_type"),
        F.col("updated_on").isNotNull().alias("_in_catalog"))
    rows = first_per_key(rows, ["warehouse_name"], [F.col("_in_catalog").desc()]).drop("_in_catalog")
    return with_audit(rows, "combined_warehouse_id", ["warehouse_name"], rows.columns, run_ts)


class Dimensions:
    """The eleven dimensions of one run, each built once."""

    NAMES = ["access_history", "database", "error", "login_history", "roles", "schema",
             "sessions", "table", "tags", "users", "warehouse"]

    def __init__(self, log: UsageLog, staged: Staged, run_ts: dt.datetime):
        self.log, self.staged, self.run_ts = log, staged, run_ts

    @cached_property
    def access_history(self) -> DataFrame:
        return dim_access_history(self.staged.access, self.staged.queries, self.run_ts)

    @cached_property
    def database(self) -> DataFrame:
        return dim_database(self.log.catalog_databases, self.staged.queries, self.run_ts)

    @cached_property
    def error(self) -> DataFrame:
        return dim_error(self.log.error_codes, self.staged.queries, self.run_ts)

    @cached_property
    def login_history(self) -> DataFrame:
        return dim_login_history(self.log.login_history, self.log.sessions, self.run_ts)

    @cached_property
    def roles(self) -> DataFrame:
        return dim_roles(self.log.catalog_roles, self.staged.queries, self.run_ts)

    @cached_property
    def schema(self) -> DataFrame:
        return dim_schema(self.log.catalog_schemata, self.staged.queries, self.run_ts)

    @cached_property
    def sessions(self) -> DataFrame:
        return dim_sessions(self.log.sessions, self.staged.queries, self.run_ts)

    @cached_property
    def table(self) -> DataFrame:
        return dim_table(self.log.catalog_tables, self.staged.objects, self.run_ts)

    @cached_property
    def tags(self) -> DataFrame:
        return dim_tags(self.log.catalog_tags, self.staged.queries, self.run_ts)

    @cached_property
    def users(self) -> DataFrame:
        return dim_users(self.log.catalog_users, self.staged.queries, self.run_ts)

    @cached_property
    def warehouse(self) -> DataFrame:
        return dim_warehouse(self.log.catalog_warehouses, self.staged.queries, self.run_ts)

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)
