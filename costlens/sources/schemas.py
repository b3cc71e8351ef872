"""Declared schemas of the warehouse usage logs.

Each input has one explicit schema: column names are lower case and types follow
how the pipeline uses a column.  Every declared column is required; columns the
source carries beyond these pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampType()
B = T.BooleanType()
D = T.DateType()
CREDITS = T.DecimalType(20, 10)
BALANCE = T.DecimalType(38, 10)
RATE = T.DecimalType(38, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


QUERY_HISTORY = _schema(
    ("query_id", S), ("query_text", S), ("database_name", S), ("schema_name", S),
    ("query_type", S), ("session_id", L), ("user_name", S), ("role_name", S),
    ("warehouse_id", L), ("warehouse_name", S), ("warehouse_size", S),
    ("warehouse_type", S), ("cluster_number", L), ("query_tag", S),
    ("execution_status", S), ("error_code", S), ("error_message", S),
    ("start_time", TS), ("end_time", TS), ("total_elapsed_time", L),
    ("bytes_scanned", L), ("rows_produced", L), ("compilation_time", L),
    ("execution_time", L), ("queued_provisioning_time", L), ("queued_repair_time", L),
    ("queued_overload_time", L), ("transaction_blocked_time", L),
    ("outbound_data_transfer_cloud", S), ("outbound_data_transfer_region", S),
    ("outbound_data_transfer_bytes", L), ("inbound_data_transfer_cloud", S),
    ("inbound_data_transfer_region", S), ("inbound_data_transfer_bytes", L),
    ("list_external_files_time", L), ("credits_used_cloud_services", CREDITS),
    ("external_function_total_sent_bytes", L),
    ("external_function_total_received_bytes", L),
    ("is_client_generated_statement", B),
)

ACCESS_HISTORY = _schema(
    ("query_id", S), ("query_start_time", TS), ("user_name", S),
    ("direct_objects_accessed", S), ("base_objects_accessed", S), ("objects_modified", S),
)

SESSIONS = _schema(
    ("session_id", L), ("created_on", TS), ("user_name", S), ("authentication_method", S),
    ("login_event_id", L), ("client_application_version", S), ("client_application_id", S),
    ("client_environment", S), ("client_build_id", S), ("client_version", S),
)

LOGIN_HISTORY = _schema(
    ("event_id", L), ("event_timestamp", TS), ("event_type", S), ("user_name", S),
    ("client_ip", S), ("reported_client_type", S), ("reported_client_version", S),
    ("first_authentication_factor", S), ("second_authentication_factor", S),
    ("is_success", S), ("error_code", L), ("error_message", S), ("related_event_id", L),
    ("connection", S),
)

WAREHOUSE_METERING_HISTORY = _schema(
    ("organization_name", S), ("account_name", S), ("account_locator", S), ("region", S),
    ("service_type", S), ("start_time", TS), ("end_time", TS), ("warehouse_id", L),
    ("warehouse_name", S), ("credits_used", CREDITS), ("credits_used_compute", CREDITS),
    ("credits_used_cloud_services", CREDITS),
)

RATE_SHEET_DAILY = _schema(
    ("date", D), ("organization_name", S), ("contract_number", L), ("account_name", S),
    ("account_locator", S), ("region", S), ("service_level", S), ("usage_type", S),
    ("currency", S), ("effective_rate", RATE), ("service_type", S),
)

REMAINING_BALANCE_DAILY = _schema(
    ("date", D), ("organization_name", S), ("contract_number", L), ("currency", S),
    ("free_usage_balance", BALANCE), ("capacity_balance", BALANCE),
    ("on_demand_consumption_balance", BALANCE), ("rollover_balance", BALANCE),
)

REPLICATION_USAGE_HISTORY = _schema(
    ("organization_name", S), ("account_name", S), ("account_locator", S), ("region", S),
    ("usage_date", D), ("database_id", L), ("database_name", S), ("credits_used", CREDITS),
    ("bytes_transferred", L),
)

# Average bytes that each database stores per day.
STORAGE_USAGE_HISTORY = _schema(
    ("usage_date", D), ("database_id", L), ("database_name", S), ("deleted", TS),
    ("average_database_bytes", L), ("average_failsafe_bytes", L),
)

CATALOG_TABLES = _schema(
    ("table_id", L), ("table_name", S), ("table_schema_id", L), ("table_schema", S),
    ("table_catalog_id", L), ("table_catalog", S), ("table_owner", S), ("table_type", S),
    ("is_transient", S), ("clustering_key", S), ("row_count", L), ("bytes", L),
    ("retention_time", L), ("created", TS), ("last_altered", TS), ("deleted", TS),
    ("comment", S),
)

CATALOG_SCHEMATA = _schema(
    ("schema_id", L), ("schema_name", S), ("catalog_id", L), ("catalog_name", S),
    ("schema_owner", S), ("is_transient", S), ("is_managed_access", S), ("retention_time", L),
    ("default_character_set_catalog", S), ("default_character_set_schema", S),
    ("default_character_set_name", S), ("sql_path", S), ("created", TS),
    ("last_altered", TS), ("deleted", TS), ("comment", S),
)

CATALOG_USERS = _schema(
    ("user_id", L), ("name", S), ("created_on", TS), ("deleted_on", TS), ("login_name", S),
    ("display_name", S), ("email", S), ("has_password", B), ("disabled", B),
    ("default_role", S), ("expires_at", TS),
)

CATALOG_WAREHOUSES = _schema(
    ("name", S), ("state", S), ("type", S), ("size", S), ("min_cluster_count", L),
    ("max_cluster_count", L), ("auto_suspend", L), ("auto_resume", B), ("created_on", TS),
    ("updated_on", TS), ("owner", S), ("uuid", S),
)

ERROR_CODES = _schema(("error_type", S), ("error_code", S), ("description", S))

# Optional catalogs: absent inputs are read as empty tables of this shape.
CATALOG_DATABASES = _schema(
    ("database_name", S), ("database_owner", S), ("is_transient", S), ("comment", S),
    ("created", TS), ("last_altered", TS), ("deleted", TS),
)

CATALOG_ROLES = _schema(
    ("name", S), ("comment", S), ("owner", S), ("created_on", TS), ("deleted_on", TS),
)

CATALOG_TAGS = _schema(
    ("tag_name", S), ("tag_schema", S), ("tag_database", S), ("tag_owner", S),
    ("tag_comment", S), ("allowed_values", S), ("created", TS), ("last_altered", TS),
    ("deleted", TS),
)

DECLARED: dict[str, T.StructType] = {
    "query_history": QUERY_HISTORY,
    "access_history": ACCESS_HISTORY,
    "sessions": SESSIONS,
    "login_history": LOGIN_HISTORY,
    "warehouse_metering_history": WAREHOUSE_METERING_HISTORY,
    "rate_sheet_daily": RATE_SHEET_DAILY,
    "remaining_balance_daily": REMAINING_BALANCE_DAILY,
    "replication_usage_history": REPLICATION_USAGE_HISTORY,
    "storage_usage_history": STORAGE_USAGE_HISTORY,
    "catalog_tables": CATALOG_TABLES,
    "catalog_schemata": CATALOG_SCHEMATA,
    "catalog_users": CATALOG_USERS,
    "catalog_warehouses": CATALOG_WAREHOUSES,
    "error_codes": ERROR_CODES,
    "catalog_databases": CATALOG_DATABASES,
    "catalog_roles": CATALOG_ROLES,
    "catalog_tags": CATALOG_TAGS,
}

# Inputs that a deployment may not export; they are read as empty when absent.
OPTIONAL_INPUTS = frozenset({"replication_usage_history", "storage_usage_history", "catalog_databases", "catalog_roles", "catalog_tags"})
