"""The mart's data checks: non-NULL columns, unique keys and joinable fact keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.operators.checks import null_counts, repeated_values, union_all
from costlens.plans.fact import FACT_COLUMNS

# Columns that may hold NULL; every other output column is asserted non-NULL.
NULLABLE = {
    "dim_access_history": {"user_name"},
    "dim_database": {"deleted"},
    "dim_login_history": {"related_event_id"},
    "dim_sessions": {"login_event_id", "client_application_version", "client_application_id",
                     "client_build_id", "client_version"},
    "dim_table": {"deleted"},
    "dim_users": {"has_password"},
    "dim_warehouse": {"auto_suspend", "auto_resume", "uuid", "state", "warehouse_size",
                      "warehouse_type"},
    "fact_usage_metrics": {"bytes_scanned", "outbound_data_transfer_bytes", "inbound_data_transfer_bytes",
                           "external_function_total_sent_bytes", "compute_cost", "cloud_services_cost",
                           "query_cost", "currency"},
}

# Columns asserted unique, per model.
UNIQUE = [
    ("dim_access_history", "access_history_id"), ("dim_access_history", "query_id"),
    ("dim_database", "database_id"), ("dim_error", "error_id"), ("dim_error", "error_code"),
    ("dim_login_history", "event_id"), ("dim_roles", "roles_id"), ("dim_schema", "schema_id"),
    ("dim_sessions", "combined_session_id"), ("dim_sessions", "session_id"),
    ("dim_table", "table_id"), ("dim_tags", "tags_id"), ("dim_users", "combined_users_id"),
    ("dim_warehouse", "combined_warehouse_id"), ("dim_warehouse", "uuid"),
    ("cost_per_query", "query_id"),
]

# Fact key -> (dimension model, dimension column).
RELATIONSHIPS = [
    ("access_history_id", "dim_access_history", "access_history_id"),
    ("query_id", "dim_access_history", "query_id"),
    ("login_history_id", "dim_login_history", "login_history_id"),
    ("combined_session_id", "dim_sessions", "combined_session_id"),
    ("database_id", "dim_database", "database_id"),
    ("error_id", "dim_error", "error_id"),
    ("roles_id", "dim_roles", "roles_id"),
    ("schema_id", "dim_schema", "schema_id"),
    ("tags_id", "dim_tags", "tags_id"),
    ("combined_users_id", "dim_users", "combined_users_id"),
    ("combined_warehouse_id", "dim_warehouse", "combined_warehouse_id"),
    ("table_id", "dim_table", "table_id"),
]


def check_not_null(models: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every asserted column of every model given."""
    frames = []
    for name, df in models.items():
        if name == "cost_per_query":
            cols = ["query_id"]
        else:
            nullable = NULLABLE.get("fact_usage_metrics" if name.startswith("fact") else name, set())
            cols = [c for c in df.columns if c not in nullable]
        frames.append(null_counts(df, name, cols))
    return union_all(frames)


def check_unique(models: dict[str, DataFrame]) -> DataFrame:
    return union_all([repeated_values(models[m], m, c) for m, c in UNIQUE if m in models])


def check_relationships(facts: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """Orphan rows and keys of every fact key.

    One pass over each fact counts the rows per key value, combined before the
    shuffle; only distinct values are then looked up in the dimensions, those of
    all facts at once.
    """
    targets = union_all([dims[d].select(F.lit(i).alias("_i"), F.col(c).cast("string").alias("_key")).distinct()
                         for i, (_, d, c) in enumerate(RELATIONSHIPS)])
    keys = F.array(*[F.struct(F.lit(i).alias("_i"), F.col(k).cast("string").alias("_key"))
                     for i, (k, _, _) in enumerate(RELATIONSHIPS)])
    values = union_all([fact.select(F.inline(keys)).groupBy("_i", "_key").agg(F.count(F.lit(1)).alias("_rows"))
                        .withColumn("mode", F.lit(mode)) for mode, fact in facts.items()])
    found = targets.withColumn("_found", F.lit(True))
    missing = F.col("_found").isNull()
    counts = (values.join(found, ["_i", "_key"], "left").groupBy("mode", "_i")
              .agg(F.coalesce(F.sum(F.when(missing, F.col("_rows"))), F.lit(0)).alias("orphan_rows"),
                   F.count(F.when(missing, F.col("_key"))).alias("orphan_keys")))
    names = targets.sparkSession.createDataFrame(
        [(i, mode, k, f"{d}.{c}") for mode in facts for i, (k, d, c) in enumerate(RELATIONSHIPS)],
        "_i int, mode string, fact_column string, dimension string")
    return names.join(counts, ["mode", "_i"], "left").select(
        "mode", "fact_column", "dimension",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("orphan_rows", "orphan_keys")])


def data_checks_cost_per_query(costs: DataFrame) -> DataFrame:
    """Two checks on the cost table: query_id never NULL, never repeated."""
    nulls = costs.agg(F.count_if(F.col("query_id").isNull()).alias("failures")).select(
        F.lit("not_null").alias("check_name"), F.lit("query_id").alias("column_name"),
        F.col("failures").cast("long"))
    dups = (costs.where(F.col("query_id").isNotNull()).groupBy("query_id").count()
            .agg(F.count_if(F.col("count") > 1).alias("failures"))
            .select(F.lit("unique").alias("check_name"), F.lit("query_id").alias("column_name"),
                    F.col("failures").cast("long")))
    return nulls.unionByName(dups).withColumn("passed", F.col("failures") == 0)


__all__ = ["FACT_COLUMNS", "check_not_null", "check_unique", "check_relationships",
           "data_checks_cost_per_query"]
