"""Entry points: one function per query, each taking ``(spark, base_dir)``.

``base_dir`` holds the raw inputs as ``<name>.parquet``.  Every function
returns a DataFrame without running it, except where the job's purpose is to
write tables (the mart builds), which write under a fresh folder in the
session's checkpoint directory and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlens.functions.variants import allow_repeated_keys
from costlens.operators.upsert import VersionedTable
from costlens.plans import access as _access
from costlens.plans import activity as _activity
from costlens.plans import billing as _billing
from costlens.plans import checks as _checks
from costlens.plans import costs as _costs
from costlens.plans import free_json as _free_json
from costlens.plans import mart as _mart
from costlens.plans import params as _params
from costlens.plans import rates as _rates
from costlens.plans import reports as _reports
from costlens.plans import security as _security
from costlens.plans import staging as _staging
from costlens.plans import validation as _validation
from costlens.plans.model import UsageModel
from costlens.sources.readers import UsageLog, read_error_codes, read_source
from costlens.sources.sinks import overwrite_partitions
from costlens.sources.sinks import warehouse_snapshot as warehouse_listing


def _model(spark: SparkSession, base_dir: str) -> UsageModel:
    return UsageModel.from_dir(spark, base_dir)


# Staging ---------------------------------------------------------------------

def stage_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model(spark, base_dir).staged_queries


def stage_access(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model(spark, base_dir).staged_access


def accessed_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model(spark, base_dir).accessed_objects


def tables_per_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staging.tables_per_query(_model(spark, base_dir).accessed_objects)


# Prices and costs ------------------------------------------------------------

def daily_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model(spark, base_dir).daily_rates


def cost_per_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model(spark, base_dir).cost_per_query


def query_hour_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model(spark, base_dir).query_hour_slices.select(
        "query_id", "warehouse_id", "hour_start", "slice_ms", "share")


def daily_billable_cloud_services(spark: SparkSession, base_dir: str) -> DataFrame:
    return _costs.daily_billable_cloud_services(_model(spark, base_dir).metering)


# Dimensions and fact ---------------------------------------------------------

def _dim(name: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return _model(spark, base_dir).dims.get(name)
    job.__name__ = f"dim_{name}"
    job.__doc__ = f"The {name} dimension of a full build."
    return job


dim_access_history = _dim("access_history")
dim_database = _dim("database")
dim_error = _dim("error")
dim_login_history = _dim("login_history")
dim_roles = _dim("roles")
dim_schema = _dim("schema")
dim_sessions = _dim("sessions")
dim_table = _dim("table")
dim_tags = _dim("tags")
dim_users = _dim("users")
dim_warehouse = _dim("warehouse")


def fact_usage_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model(spark, base_dir).fact_original


def fact_usage_metrics_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model(spark, base_dir).fact_corrected


# Data checks -----------------------------------------------------------------

def _star(m: UsageModel, corrected: bool = True) -> dict[str, DataFrame]:
    models = {f"dim_{n}": m.dims.get(n) for n in m.dims.NAMES}
    models["fact_usage_metrics"] = m.fact(corrected)
    models["cost_per_query"] = m.cost_per_query
    return models


def check_not_null_star(spark: SparkSession, base_dir: str) -> DataFrame:
    return _checks.check_not_null(_star(_model(spark, base_dir)))


def check_unique_star(spark: SparkSession, base_dir: str) -> DataFrame:
    return _checks.check_unique(_star(_model(spark, base_dir)))


def check_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _model(spark, base_dir)
    dims = {f"dim_{n}": m.dims.get(n) for n in m.dims.NAMES}
    return _checks.check_relationships(
        {"reference": m.fact_original, "corrected": m.fact_corrected}, dims)


def data_checks_cost_per_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return _checks.data_checks_cost_per_query(_model(spark, base_dir).cost_per_query)


# Usage and cost reports ------------------------------------------------------

def table_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _model(spark, base_dir)
    return _reports.table_usage(m.dims.table, m.fact_corrected)


def usage_by_user_and_client(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _model(spark, base_dir)
    return _reports.usage_by_user_and_client(m.staged_queries, m.log.sessions, m.log.login_history,
                                             m.cost_per_query)


def daily_usage_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _model(spark, base_dir)
    return _reports.daily_usage_trend(m.staged_queries, m.cost_per_query)


def top_queries_by_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _model(spark, base_dir)
    return _reports.top_queries_by_cost(m.staged_queries, m.cost_per_query)


def cost_by_user_month(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _model(spark, base_dir)
    return _reports.cost_by_user_month(m.staged_queries, m.cost_per_query)


def cost_by_role_month(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _model(spark, base_dir)
    return _reports.cost_by_role_month(m.staged_queries, m.cost_per_query)


def cost_by_query_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _model(spark, base_dir)
    return _reports.cost_by_query_tag(m.staged_queries, m.cost_per_query)


def cost_by_database_context(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _model(spark, base_dir)
    return _reports.cost_by_database_context(m.staged_queries, m.cost_per_query)


def query_fingerprint_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _model(spark, base_dir)
    return _reports.query_fingerprint_cost(m.staged_queries, m.cost_per_query)


def role_table_access(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _model(spark, base_dir)
    return _reports.role_table_access(m.accessed_objects, m.staged_queries)


def table_usage_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store reads per table by day, replacing only the days computed, and return what is stored."""
    m = _model(spark, base_dir)
    usage = _reports.table_usage_daily(m.accessed_objects, m.staged_queries)
    path = stored_table(spark, "table-usage-daily", base_dir)
    overwrite_partitions(usage, path, ["date"])
    return spark.read.schema(usage.schema).parquet(path).select(*usage.columns)


def approx_distinct_readers_per_table(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _model(spark, base_dir)
    return _reports.approx_distinct_readers_per_table(m.accessed_objects, m.staged_queries)


# Metering, prices and balances -----------------------------------------------

def _account_rates(log: UsageLog) -> DataFrame:
    return _rates.rates_by_account(log.rate_sheet_daily, log.remaining_balance_daily)


def account_bill_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    log = _model(spark, base_dir).log
    return _billing.account_bill_daily(log.warehouse_metering_history, log.replication_usage_history, _account_rates(log))


def replication_cost_by_database(spark: SparkSession, base_dir: str) -> DataFrame:
    log = _model(spark, base_dir).log
    return _billing.replication_cost_by_database(log.replication_usage_history, _account_rates(log))


def query_complexity_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _model(spark, base_dir)
    return _reports.query_complexity_cost(m.cost_per_query, m.staged_queries, _staging.tables_per_query(m.accessed_objects),
                                          _access.columns_per_query(m.log.access_history))


def warehouse_daily_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _model(spark, base_dir)
    return _billing.warehouse_daily_cost(m.metering, m.daily_rates)


def cost_reconciliation_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _model(spark, base_dir)
    return _billing.cost_reconciliation_daily(m.staged_queries, m.metering)


def unattributed_idle_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _model(spark, base_dir)
    return _billing.unattributed_idle_credits(m.staged_queries, m.metering)


def cost_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _model(spark, base_dir)
    return _billing.cost_coverage_gaps(m.staged_queries, m.metering, m.cost_per_query)


def daily_cost_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return _billing.daily_cost_anomalies(_model(spark, base_dir).metering)


def daily_credit_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return _billing.daily_credit_forecast(_model(spark, base_dir).metering)


def rate_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return _billing.rate_change_log(_model(spark, base_dir).log.rate_sheet_daily)


def overage_days(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _model(spark, base_dir)
    return _billing.overage_days(m.log.remaining_balance_daily, m.daily_rates)


def balance_runway(spark: SparkSession, base_dir: str) -> DataFrame:
    return _billing.balance_runway(_model(spark, base_dir).log.remaining_balance_daily)


def warehouse_size_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return _billing.warehouse_size_history(_model(spark, base_dir).log.catalog_warehouses)


# Statement log ---------------------------------------------------------------

def failed_queries_by_error(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _model(spark, base_dir)
    return _activity.failed_queries_by_error(m.log.query_history, m.log.error_codes)


def queue_time_by_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    return _activity.queue_time_by_warehouse(_model(spark, base_dir).log.query_history)


def long_running_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    return _activity.long_running_queries(_model(spark, base_dir).log.query_history)


def usage_by_hour_of_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return _activity.usage_by_hour_of_week(_model(spark, base_dir).log.query_history)


def elapsed_quantiles_per_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    return _activity.elapsed_quantiles_per_warehouse(_model(spark, base_dir).log.query_history)


def user_activity_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _activity.user_activity_sessions(_model(spark, base_dir).log.query_history)


def warehouse_concurrency_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    return _activity.warehouse_concurrency_peak(_model(spark, base_dir).log.query_history)


def warehouse_utilization_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _model(spark, base_dir)
    return _activity.warehouse_utilization_hourly(m.log.query_history, m.metering)


def user_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _model(spark, base_dir)
    return _activity.user_activity_summary(m.log.query_history, m.log.login_history, m.log.catalog_users)


# Access log and catalog ------------------------------------------------------

def unused_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _model(spark, base_dir)
    return _access.unused_tables(m.log.catalog_tables, m.log.access_history, m.accessed_objects)


def uncatalogued_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _model(spark, base_dir)
    return _access.uncatalogued_objects(m.log.catalog_tables, m.log.access_history)


def column_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return _access.column_usage(_model(spark, base_dir).log.access_history)


def table_lineage_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return _access.table_lineage_edges(_model(spark, base_dir).log.access_history)


def table_lineage_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    return _access.table_lineage_closure(_model(spark, base_dir).log.access_history)


def dropped_tables_still_read(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _model(spark, base_dir)
    return _access.dropped_tables_still_read(m.log.catalog_tables, m.accessed_objects, m.staged_queries)


def table_change_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who is hit if a table changes: the tables built from it and everyone who reads any of them."""
    return _access.table_change_impact(_model(spark, base_dir).log.access_history)


def ownership_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who owns what, to find objects whose owning role was dropped, is unknown or was never set."""
    log = _model(spark, base_dir).log
    return _access.ownership_by_role({name: log.table(name) for name in (*[n for _, n, _, _ in _access.OWNED], "catalog_warehouses")})


def auto_suspend_simulation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running time and starts of each warehouse under different auto-suspend times, to choose the cheapest."""
    return _activity.auto_suspend_simulation(_model(spark, base_dir).log.query_history)


def column_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    log = _model(spark, base_dir).log
    return _access.column_access_log(log.access_history, log.query_history)


def access_json_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the access records with malformed lists in a side table and return it."""
    bad = _access.access_json_quarantine(_model(spark, base_dir).log.access_history)
    return _replace_stored(bad, "access-quarantine", base_dir)


# Logins and sessions ---------------------------------------------------------

def inactive_users(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _model(spark, base_dir)
    return _security.inactive_users(m.log.catalog_users, m.log.query_history, m.log.login_history)


def login_failures_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return _security.login_failures_by_user(_model(spark, base_dir).log.login_history)


def password_spray_suspects(spark: SparkSession, base_dir: str) -> DataFrame:
    return _security.password_spray_suspects(_model(spark, base_dir).log.login_history)


def client_version_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return _security.client_version_mix(_model(spark, base_dir).log.sessions)


def session_client_environment(spark: SparkSession, base_dir: str) -> DataFrame:
    return _security.session_client_environment(_model(spark, base_dir).log.sessions)


def session_environment_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client environment of each session as typed columns, so that versions compare as numbers."""
    allow_repeated_keys(spark)
    return _free_json.session_environment_typed(_model(spark, base_dir).log.sessions)


def json_field_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field in the free-form JSON of the logs, to notice when the source changes its format."""
    log = UsageLog(spark, base_dir)
    return _free_json.json_field_inventory({t: spark.read.parquet(log.path(t)) for t in _free_json.JSON_COLUMNS})


# Sources ---------------------------------------------------------------------

def source_scan_query_history(spark: SparkSession, base_dir: str) -> DataFrame:
    _params.ensure_utc(spark)
    return read_source(spark, UsageLog(spark, base_dir).path("query_history"), "query_history")


def load_error_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_error_codes(spark, UsageLog(spark, base_dir).path("error_codes"))


def source_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    log = UsageLog(spark, base_dir)
    report = _validation.source_duplicate_report({t: spark.read.parquet(log.path(t)) for t in _validation.INPUT_TABLES})
    return _replace_stored(report, "source-report", base_dir)


# Mart builds -----------------------------------------------------------------

def mart_root(spark: SparkSession, name: str = "mart", run: str | None = None) -> str:
    """A folder for one run's tables, fresh unless the run is named: inside the session's shared checkpoint
    folder when one is configured, else inside its table warehouse folder."""
    import uuid
    base = _params.checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir or spark.sql.warehouse.dir to a shared folder")
    return f"{base.rstrip('/')}/costlens-{name}-{run or uuid.uuid4().hex}"


def stored_table(spark: SparkSession, name: str, base_dir: str) -> str:
    """The folder of a table that every run over the same inputs writes again."""
    import hashlib
    return mart_root(spark, name, hashlib.sha256(base_dir.encode()).hexdigest()[:16])


def _replace_stored(df: DataFrame, name: str, base_dir: str) -> DataFrame:
    """Replace a stored table and return it as stored; readers of the old version are not disturbed."""
    return VersionedTable(df.sparkSession, stored_table(df.sparkSession, name, base_dir)).write(df)


def usage_mart_full_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the whole mart under a fresh folder and return the fact as written."""
    m = _model(spark, base_dir)
    return _mart.full_build(m.log, m.run, mart_root(spark)).fact


def warehouse_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the stored warehouse snapshot with the exported listing; return it as stored."""
    listing = spark.read.parquet(UsageLog(spark, base_dir).path("catalog_warehouses"))
    return _replace_stored(warehouse_listing(listing), "warehouse-snapshot", base_dir)
