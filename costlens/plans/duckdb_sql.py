"""Reference SQL for DuckDB, stating independently what the models return.

Each constant is one DuckDB query over views named like the inputs
(``query_history``, ``access_history`` ...), with the session zone UTC.  The
hour slicing here joins against an hour spine instead of exploding intervals,
so it checks the Spark plan by a different route.  The tests compare each
Spark model with its constant.
"""

from __future__ import annotations

ACCOUNT = "QK48213"

# Statements finished after the initial mark that have an access record, one per id.
_STAGED = """
staged AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY start_time) AS _rn
        FROM query_history
        WHERE end_time > TIMESTAMPTZ '1901-01-01 00:00:00+00'
    ) WHERE _rn = 1 AND query_id IN (SELECT query_id FROM access_history)
)"""

_STAGED_ACCESS = """
staged_access AS (
    SELECT query_id, query_start_time, user_name, direct_objects_accessed,
           base_objects_accessed, objects_modified
    FROM access_history
    WHERE query_id IN (SELECT query_id FROM query_history WHERE end_time IS NOT NULL)
)"""

_OBJECTS = _STAGED_ACCESS + """,
object_elements AS (
    SELECT query_id, unnest(json_extract(base_objects_accessed, '$[*]')) AS e
    FROM staged_access
    WHERE json_valid(base_objects_accessed) AND json_type(base_objects_accessed) = 'ARRAY'
),
objects AS (
    SELECT query_id,
           replace(split_part(n, '.', 1), '"', '') AS database_name,
           replace(split_part(n, '.', 2), '"', '') AS schema_name,
           replace(split_part(n, '.', 3), '"', '') AS table_name
    FROM (SELECT query_id, json_extract_string(e, '$.objectName') AS n FROM object_elements)
    WHERE n IS NOT NULL
)"""

STAGED_QUERIES_SQL = f"WITH {_STAGED} SELECT * FROM staged"

STAGED_ACCESS_SQL = f"WITH {_STAGED_ACCESS} SELECT * FROM staged_access"

ACCESSED_OBJECTS_SQL = f"WITH {_OBJECTS} SELECT * FROM objects"

TABLES_PER_QUERY_SQL = f"""WITH {_OBJECTS}
SELECT query_id, count(*)::BIGINT AS table_count FROM (
    SELECT DISTINCT query_id,
        coalesce(nullif(trim(database_name), ''), 'N/A'),
        coalesce(nullif(trim(schema_name), ''), 'N/A'),
        coalesce(nullif(trim(table_name), ''), 'N/A')
    FROM objects)
GROUP BY query_id"""


_METERING = f"""
metering AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY account_locator, start_time, warehouse_id) AS _rn
        FROM warehouse_metering_history WHERE account_locator = '{ACCOUNT}'
    ) WHERE _rn = 1
)"""

_DAILY_CREDITS = _METERING + """,
daily_credits AS (
    SELECT CAST(start_time AS DATE) AS date,
           sum(credits_used_compute)::DECIMAL(38,10) AS compute_credits,
           coalesce(sum(credits_used_cloud_services), 0)::DECIMAL(38,10) AS cloud_services_credits
    FROM metering GROUP BY 1
)"""

DAILY_BILLABLE_CLOUD_SERVICES_SQL = f"""WITH {_DAILY_CREDITS}
SELECT date, compute_credits, cloud_services_credits,
       greatest(cloud_services_credits - 0.1 * compute_credits, 0)::DECIMAL(38,10) AS billable_credits
FROM daily_credits"""


_RUN_TS = """
run_ts AS (
    SELECT (max(date) + INTERVAL 1 DAY)::TIMESTAMP AS ts FROM rate_sheet_daily WHERE account_locator = '""" + ACCOUNT + """'
)"""

_KEY_NULL = "'_dbt_utils_surrogate_key_null_'"


def _k(*cols: str) -> str:
    """DuckDB text of the surrogate key of the given column expressions."""
    parts = " || '-' || ".join(f"coalesce(CAST({c} AS VARCHAR), {_KEY_NULL})" for c in cols)
    return f"md5({parts})"


def _nb(c: str) -> str:
    """NULL when blank (only spaces), else the value."""
    return f"CASE WHEN trim({c}, ' ') <> '' THEN {c} END"


DIM_ERROR_SQL = f"""WITH {_STAGED}, {_RUN_TS},
lookup AS (
    SELECT DISTINCT ON (error_code) error_type, error_code, description FROM (
        SELECT error_type, error_code, description FROM error_codes
        UNION ALL SELECT '-', '0', 'Not Available')
),
observed AS (
    SELECT DISTINCT ON (code) code, msg FROM (
        SELECT coalesce(error_code, '0') AS code, error_message AS msg, start_time, query_id FROM staged)
    ORDER BY code, start_time DESC NULLS LAST, query_id DESC
)
SELECT {_k("coalesce(l.error_code, o.code)")} AS error_id, coalesce(l.error_type, 'N/A') AS error_type,
       coalesce(l.error_code, o.code) AS error_code,
       coalesce({_nb("l.description")}, {_nb("o.msg")}, 'N/A') AS description,
       (SELECT ts FROM run_ts) AS createdts, (SELECT ts FROM run_ts) AS updateddts
FROM lookup AS l FULL OUTER JOIN observed AS o ON l.error_code = o.code"""

DIM_USERS_SQL = f"""WITH {_STAGED}, {_RUN_TS},
cat AS (
    SELECT DISTINCT ON (name) * FROM catalog_users ORDER BY name, created_on DESC NULLS FIRST, user_id DESC
),
obs AS (SELECT DISTINCT user_name FROM staged),
j AS (
    SELECT coalesce({_nb("c.name")}, {_nb("o.user_name")}, 'N/A') AS name,
           coalesce(c.created_on, TIMESTAMPTZ '1901-01-01 00:00:00+00') AS created_on,
           coalesce(c.deleted_on, TIMESTAMPTZ '1901-01-01 00:00:00+00') AS deleted_on,
           coalesce(c.login_name, 'N/A') AS login_name, coalesce(c.email, 'N/A') AS email, c.has_password,
           coalesce(c.default_role, 'N/A') AS default_role,
           coalesce(c.expires_at, TIMESTAMPTZ '1901-01-01 00:00:00+00') AS expires_at,
           coalesce(c.display_name, 'N/A') AS display_name, c.user_id IS NOT NULL AS in_cat
    FROM cat AS c FULL OUTER JOIN obs AS o ON c.name = o.user_name
)
SELECT {_k("name")} AS combined_users_id, * EXCLUDE (in_cat, rn),
       (SELECT ts FROM run_ts) AS createdts, (SELECT ts FROM run_ts) AS updateddts
FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY in_cat DESC) AS rn FROM j) WHERE rn = 1"""

DIM_SCHEMA_SQL = f"""WITH {_STAGED}, {_RUN_TS},
cat AS (
    SELECT DISTINCT ON (catalog_name, schema_name) * FROM catalog_schemata
    ORDER BY catalog_name, schema_name, last_altered DESC NULLS FIRST, schema_id DESC
),
obs AS (SELECT DISTINCT database_name, schema_name FROM staged),
j AS (
    SELECT coalesce({_nb("c.catalog_name")}, {_nb("o.database_name")}, 'N/A') AS catalog_name,
           coalesce({_nb("c.schema_name")}, {_nb("o.schema_name")}, 'N/A') AS schema_name,
           coalesce(c.schema_owner, 'N/A') AS schema_owner, coalesce(c.is_transient, 'N/A') AS is_transient,
           coalesce(c.is_managed_access, 'N/A') AS is_managed_access,
           coalesce(c.default_character_set_catalog, 'N/A') AS default_character_set_catalog,
           coalesce(c.default_character_set_schema, 'N/A') AS default_character_set_schema,
           coalesce(c.default_character_set_name, 'N/A') AS default_character_set_name,
           coalesce(c.sql_path, 'N/A') AS sql_path,
           coalesce(c.created, TIMESTAMPTZ '1901-01-01 00:00:00+00') AS created,
           coalesce(c.last_altered, TIMESTAMPTZ '1901-01-01 00:00:00+00') AS last_altered,
           coalesce(c.comment, 'N/A') AS comment,
           coalesce(c.deleted, TIMESTAMPTZ '1901-01-01 00:00:00+00') AS deleted,
           c.schema_id IS NOT NULL AS in_cat
    FROM cat AS c FULL OUTER JOIN obs AS o ON c.catalog_name = o.database_name AND c.schema_name = o.schema_name
)
SELECT {_k("catalog_name", "schema_name")} AS schema_id, * EXCLUDE (in_cat, rn),
       (SELECT ts FROM run_ts) AS createdts, (SELECT ts FROM run_ts) AS updateddts
FROM (SELECT *, row_number() OVER (PARTITION BY catalog_name, schema_name ORDER BY in_cat DESC) AS rn FROM j)
WHERE rn = 1"""

_TRIM_NA = "coalesce(nullif(trim({c}, ' '), ''), 'N/A')"

DIM_TABLE_SQL = f"""WITH {_OBJECTS}, {_RUN_TS},
cat AS (
    SELECT DISTINCT ON (table_catalog, table_schema, table_name) * FROM catalog_tables
    ORDER BY table_catalog, table_schema, table_name, last_altered DESC NULLS FIRST, table_id DESC
),
obs AS (
    SELECT {_TRIM_NA.format(c="database_name")} AS kc, {_TRIM_NA.format(c="schema_name")} AS ks,
           {_TRIM_NA.format(c="table_name")} AS kt,
           min(database_name) AS odb, min(schema_name) AS osch, min(table_name) AS otbl
    FROM objects GROUP BY 1, 2, 3
),
j AS (
    SELECT coalesce({_nb("o.odb")}, {_nb("c.table_catalog")}, 'N/A') AS table_catalog,
           coalesce({_nb("o.osch")}, {_nb("c.table_schema")}, 'N/A') AS table_schema,
           coalesce({_nb("c.table_name")}, {_nb("o.otbl")}, 'N/A') AS table_name,
           coalesce(c.table_owner, 'N/A') AS table_owner, coalesce(c.table_type, 'N/A') AS table_type,
           coalesce(c.row_count, 0) AS row_count,
           coalesce(c.created, TIMESTAMPTZ '1901-01-01 00:00:00+00') AS created,
           coalesce(c.deleted, TIMESTAMPTZ '1901-01-01 00:00:00+00') AS deleted,
           c.table_id IS NOT NULL AS in_cat, c.last_altered AS la, c.table_id AS tid
    FROM cat AS c FULL OUTER JOIN obs AS o
      ON {_TRIM_NA.format(c="c.table_catalog")} = o.kc AND {_TRIM_NA.format(c="c.table_schema")} = o.ks
     AND {_TRIM_NA.format(c="c.table_name")} = o.kt
)
SELECT {_k("table_catalog", "table_schema", "table_name")} AS table_id, * EXCLUDE (in_cat, la, tid, rn),
       (SELECT ts FROM run_ts) AS createdts, (SELECT ts FROM run_ts) AS updateddts
FROM (SELECT *, row_number() OVER (PARTITION BY table_catalog, table_schema, table_name
                                   ORDER BY in_cat DESC, la DESC NULLS FIRST, tid DESC) AS rn FROM j)
WHERE rn = 1"""

DIM_SESSIONS_SQL = f"""WITH {_STAGED}, {_RUN_TS},
cat AS (SELECT DISTINCT ON (session_id) * FROM sessions ORDER BY session_id),
obs AS (
    SELECT DISTINCT ON (session_id) session_id, user_name FROM staged
    ORDER BY session_id, start_time DESC NULLS LAST, query_id DESC
),
j AS (
    SELECT coalesce(c.session_id, o.session_id, 0) AS session_id,
           coalesce(c.user_name, o.user_name, 'N/A') AS user_name,
           coalesce(c.created_on, TIMESTAMPTZ '1901-01-01 00:00:00+00') AS created_on,
           coalesce(c.authentication_method, 'N/A') AS authentication_method,
           c.login_event_id, c.client_application_version, c.client_application_id, c.client_environment,
           c.client_build_id, c.client_version
    FROM cat AS c FULL OUTER JOIN obs AS o ON c.session_id = o.session_id
)
SELECT {_k("session_id")} AS combined_session_id, *,
       (SELECT ts FROM run_ts) AS createdts, (SELECT ts FROM run_ts) AS updateddts
FROM j"""

DIM_LOGIN_HISTORY_SQL = f"""WITH {_RUN_TS},
obs AS (SELECT login_event_id AS eid, min(user_name) AS s_user FROM sessions
        WHERE login_event_id IS NOT NULL GROUP BY 1),
logs AS (SELECT DISTINCT ON (event_id) * FROM login_history ORDER BY event_id),
j AS (
    SELECT coalesce(l.event_timestamp, TIMESTAMPTZ '1901-01-01 00:00:00+00') AS event_timestamp,
           coalesce(l.event_id, o.eid) AS event_id, coalesce(l.event_type, 'N/A') AS event_type,
           coalesce(l.user_name, o.s_user, 'N/A') AS user_name, coalesce(l.client_ip, 'N/A') AS client_ip,
           coalesce(l.reported_client_type, 'N/A') AS reported_client_type,
           coalesce(l.reported_client_version, 'N/A') AS reported_client_version,
           coalesce(l.first_authentication_factor, 'N/A') AS first_authentication_factor,
           coalesce(l.second_authentication_factor, 'N/A') AS second_authentication_factor,
           coalesce(l.is_success, 'N/A') AS is_success, coalesce(l.error_code, 0) AS error_code,
           coalesce(l.error_message, 'N/A') AS error_message, l.related_event_id,
           coalesce(l.connection, 'N/A') AS connection
    FROM logs AS l FULL OUTER JOIN obs AS o ON l.event_id = o.eid
)
SELECT {_k("event_id")} AS login_history_id, *,
       (SELECT ts FROM run_ts) AS createdts, (SELECT ts FROM run_ts) AS updateddts
FROM j"""

DIM_WAREHOUSE_SQL = f"""WITH {_STAGED}, {_RUN_TS},
cat AS (
    SELECT DISTINCT ON (name) * FROM catalog_warehouses
    ORDER BY name, updated_on DESC NULLS FIRST, uuid DESC NULLS LAST, state DESC NULLS LAST
),
obs AS (
    SELECT DISTINCT ON (wh) wh, warehouse_size, warehouse_type FROM (
        SELECT coalesce({_nb("warehouse_name")}, 'N/A') AS wh, warehouse_size, warehouse_type, start_time, query_id
        FROM staged)
    ORDER BY wh, start_time DESC NULLS LAST, query_id DESC
),
j AS (
    SELECT coalesce({_nb("c.name")}, {_nb("o.wh")}, 'N/A') AS warehouse_name,
           coalesce(c.min_cluster_count, 0) AS min_cluster_count,
           coalesce(c.max_cluster_count, 0) AS max_cluster_count, c.auto_suspend, c.auto_resume, c.uuid,
           coalesce(c.owner, 'N/A') AS owner, c.state,
           coalesce(c.size, o.warehouse_size) AS warehouse_size, coalesce(c.type, o.warehouse_type) AS warehouse_type
    FROM cat AS c FULL OUTER JOIN obs AS o ON c.name = o.wh
)
SELECT {_k("warehouse_name")} AS combined_warehouse_id, *,
       (SELECT ts FROM run_ts) AS createdts, (SELECT ts FROM run_ts) AS updateddts
FROM j"""

DIM_ACCESS_HISTORY_SQL = f"""WITH {_STAGED}, {_STAGED_ACCESS}, {_RUN_TS},
rows AS (
    SELECT DISTINCT ON (a.query_id) a.query_id,
           coalesce(a.query_start_time, TIMESTAMPTZ '1901-01-01 00:00:00+00') AS query_start_time,
           coalesce(a.user_name, q.user_name) AS user_name, a.direct_objects_accessed,
           a.base_objects_accessed, a.objects_modified
    FROM staged_access AS a JOIN staged AS q USING (query_id)
    ORDER BY a.query_id, coalesce(a.user_name, q.user_name) IS NULL, a.base_objects_accessed DESC NULLS LAST,
             a.direct_objects_accessed DESC NULLS LAST, a.objects_modified DESC NULLS LAST,
             coalesce(a.query_start_time, TIMESTAMPTZ '1901-01-01 00:00:00+00') DESC
)
SELECT {_k("query_id")} AS access_history_id, *,
       (SELECT ts FROM run_ts) AS createdts, (SELECT ts FROM run_ts) AS updateddts
FROM rows"""

_DISTINCT_QUERIES = """
all_queries AS (SELECT DISTINCT ON (query_id) * FROM query_history ORDER BY query_id)"""

LOGIN_FAILURES_BY_USER_SQL = """
SELECT user_name, CAST(event_timestamp AS DATE) AS date, coalesce(error_code, 0) AS error_code,
       count(*) AS failures, count(DISTINCT client_ip) AS distinct_ips,
       min(event_timestamp) AS first_failure, max(event_timestamp) AS last_failure
FROM login_history WHERE is_success = 'NO' GROUP BY 1, 2, 3"""

CLIENT_VERSION_MIX_SQL = """
SELECT coalesce(client_application_id, 'N/A') AS client_application_id,
       coalesce(client_version, 'N/A') AS client_version, count(*) AS session_count,
       count(DISTINCT user_name) AS user_count, min(created_on) AS first_seen, max(created_on) AS last_seen
FROM (SELECT DISTINCT * FROM sessions) GROUP BY 1, 2"""

QUEUE_TIME_BY_WAREHOUSE_SQL = f"""WITH {_DISTINCT_QUERIES}
SELECT warehouse_name, CAST(start_time AS DATE) AS date, count(*) AS query_count,
       sum(queued_overload_time) AS overload_ms, sum(queued_provisioning_time) AS provisioning_ms,
       sum(queued_repair_time) AS repair_ms,
       count(*) FILTER (WHERE queued_overload_time > 0 OR queued_provisioning_time > 0 OR queued_repair_time > 0)
           / count(*) AS queued_share
FROM all_queries WHERE warehouse_name IS NOT NULL GROUP BY 1, 2"""

LONG_RUNNING_QUERIES_SQL = f"""WITH {_DISTINCT_QUERIES}
SELECT * FROM (
    SELECT warehouse_name,
           CAST(row_number() OVER (PARTITION BY warehouse_name ORDER BY total_elapsed_time DESC, query_id) AS INTEGER) AS rank,
           query_id, user_name, query_type, total_elapsed_time
    FROM all_queries WHERE warehouse_name IS NOT NULL AND end_time IS NOT NULL)
WHERE rank <= 5"""

USAGE_BY_HOUR_OF_WEEK_SQL = f"""WITH {_DISTINCT_QUERIES}
SELECT coalesce(warehouse_name, 'N/A') AS warehouse_name, CAST(isodow(start_time) AS INTEGER) AS weekday,
       CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS query_count, count(DISTINCT user_name) AS user_count
FROM all_queries GROUP BY 1, 2, 3"""


RATE_CHANGE_LOG_SQL = """
SELECT account_locator, service_type, usage_type, date, old_rate::DECIMAL(38,2) AS old_rate,
       effective_rate::DECIMAL(38,2) AS new_rate, CAST(date - prev_date AS INTEGER) AS days_since_previous
FROM (
    SELECT *, lag(effective_rate) OVER w AS old_rate, lag(date) OVER w AS prev_date
    FROM (SELECT DISTINCT ON (account_locator, date, usage_type) * FROM rate_sheet_daily)
    WINDOW w AS (PARTITION BY account_locator, service_type, usage_type ORDER BY date))
WHERE old_rate IS NOT NULL AND old_rate <> effective_rate"""

BALANCE_RUNWAY_SQL = """
WITH b AS (
    SELECT date, CAST(free_usage_balance + capacity_balance + on_demand_consumption_balance + rollover_balance
                      AS DOUBLE) AS total_balance
    FROM (SELECT DISTINCT * FROM remaining_balance_daily)
    WHERE free_usage_balance IS NOT NULL AND capacity_balance IS NOT NULL
      AND on_demand_consumption_balance IS NOT NULL AND rollover_balance IS NOT NULL
),
w AS (
    SELECT date, total_balance, total_balance - lag(total_balance) OVER o AS change,
           (lag(total_balance, 7) OVER o - total_balance) / (date - lag(date, 7) OVER o) AS burn_per_day
    FROM b WINDOW o AS (ORDER BY date)
)
SELECT *, CASE WHEN total_balance > 0 AND burn_per_day > 0 THEN total_balance / burn_per_day END AS runway_days
FROM w"""


ROLE_TABLE_ACCESS_SQL = f"""WITH {_STAGED}, {_OBJECTS}
SELECT coalesce(q.role_name, 'N/A') AS role_name, {_TRIM_NA.format(c="o.database_name")} AS database_name,
       {_TRIM_NA.format(c="o.schema_name")} AS schema_name, {_TRIM_NA.format(c="o.table_name")} AS table_name,
       count(DISTINCT o.query_id) AS query_count, count(DISTINCT q.user_name) AS user_count,
       max(q.start_time) AS last_read
FROM objects AS o JOIN staged AS q USING (query_id) GROUP BY 1, 2, 3, 4"""

TABLE_USAGE_DAILY_SQL = f"""WITH {_STAGED}, {_OBJECTS},
reads AS (
    SELECT DISTINCT o.query_id, {_TRIM_NA.format(c="o.database_name")} AS database_name,
           {_TRIM_NA.format(c="o.schema_name")} AS schema_name, {_TRIM_NA.format(c="o.table_name")} AS table_name
    FROM objects AS o
),
r AS (
    SELECT reads.*, q.user_name, q.start_time, q.bytes_scanned,
           count(*) OVER (PARTITION BY reads.query_id) AS n
    FROM reads JOIN staged AS q USING (query_id)
)
SELECT CAST(start_time AS DATE) AS date, database_name, schema_name, table_name, count(*) AS query_count,
       count(DISTINCT user_name) AS user_count, sum(bytes_scanned / n) AS bytes_scanned
FROM r GROUP BY 1, 2, 3, 4"""

UNCATALOGUED_OBJECTS_SQL = """
WITH a AS (SELECT DISTINCT query_id, query_start_time, user_name, direct_objects_accessed, base_objects_accessed,
                           objects_modified FROM access_history),
e AS (SELECT query_id, query_start_time, unnest(json_extract(base_objects_accessed, '$[*]')) AS el FROM a
      WHERE json_valid(base_objects_accessed) AND json_type(base_objects_accessed) = 'ARRAY'),
o AS (SELECT query_id, query_start_time,
             trim(replace(split_part(n, '.', 1), '"', ''), ' ') AS database_name,
             trim(replace(split_part(n, '.', 2), '"', ''), ' ') AS schema_name,
             trim(replace(split_part(n, '.', 3), '"', ''), ' ') AS table_name
      FROM (SELECT *, json_extract_string(el, '$.objectName') AS n FROM e) WHERE n IS NOT NULL)
SELECT database_name, schema_name, table_name, count(DISTINCT query_id) AS reads,
       min(query_start_time) AS first_read, max(query_start_time) AS last_read
FROM o
WHERE NOT EXISTS (SELECT 1 FROM catalog_tables AS c WHERE c.table_catalog = o.database_name
                  AND c.table_schema = o.schema_name AND c.table_name = o.table_name)
GROUP BY 1, 2, 3"""


_DISTINCT_ACCESS = """
a_rows AS (SELECT DISTINCT query_id, query_start_time, user_name, direct_objects_accessed, base_objects_accessed,
                           objects_modified FROM access_history)"""


def _elements(col: str, src: str = "a_rows") -> str:
    """Elements of a JSON array column of ``src`` with their objectName, for valid arrays only."""
    return f"""(SELECT query_id, query_start_time, user_name, el, json_extract_string(el, '$.objectName') AS n
        FROM (SELECT *, unnest(json_extract({col}, '$[*]')) AS el FROM {src}
              WHERE json_valid({col}) AND json_type({col}) = 'ARRAY'))"""


UNUSED_TABLES_SQL = f"""WITH {_OBJECTS},
cat AS (
    SELECT * FROM (SELECT DISTINCT ON (table_catalog, table_schema, table_name) * FROM catalog_tables
                   ORDER BY table_catalog, table_schema, table_name, last_altered DESC NULLS FIRST, table_id DESC)
    WHERE deleted IS NULL
),
direct AS (
    SELECT trim(replace(split_part(n, '.', 1), '"', ''), ' ') AS d, trim(replace(split_part(n, '.', 2), '"', ''), ' ') AS s,
           trim(replace(split_part(n, '.', 3), '"', ''), ' ') AS t
    FROM {_elements("direct_objects_accessed", "access_history")} WHERE n IS NOT NULL
),
read AS (
    SELECT trim(database_name, ' ') AS d, trim(schema_name, ' ') AS s, trim(table_name, ' ') AS t FROM objects
    UNION SELECT * FROM direct
)
SELECT table_catalog, table_schema, table_name, table_owner, table_type, row_count, bytes, last_altered
FROM cat WHERE NOT EXISTS (SELECT 1 FROM read AS r WHERE r.d = trim(cat.table_catalog, ' ')
                           AND r.s = trim(cat.table_schema, ' ') AND r.t = trim(cat.table_name, ' '))"""

COLUMN_USAGE_SQL = f"""WITH {_DISTINCT_ACCESS},
els AS (SELECT * FROM {_elements("base_objects_accessed")} WHERE n IS NOT NULL),
cols AS (
    SELECT query_id, query_start_time, user_name, n AS object_name,
           json_extract_string(c, '$.columnName') AS column_name
    FROM (SELECT *, unnest(json_extract(el, '$.columns[*]')) AS c FROM els
          WHERE json_type(json_extract(el, '$.columns')) = 'ARRAY')
)
SELECT object_name, column_name, count(DISTINCT query_id) AS query_count, count(DISTINCT user_name) AS user_count,
       max(query_start_time) AS last_read
FROM cols WHERE column_name IS NOT NULL GROUP BY 1, 2"""

TABLE_LINEAGE_EDGES_SQL = f"""WITH {_DISTINCT_ACCESS},
src AS (SELECT query_id, query_start_time, user_name, n AS source FROM {_elements("base_objects_accessed")}
        WHERE n IS NOT NULL),
tgt AS (SELECT DISTINCT query_id, query_start_time, user_name, n AS target FROM {_elements("objects_modified")}
        WHERE n IS NOT NULL)
SELECT source, target, count(DISTINCT s.query_id) AS query_count, min(s.query_start_time) AS first_seen,
       max(s.query_start_time) AS last_seen
FROM src AS s JOIN tgt AS t ON s.query_id = t.query_id AND s.query_start_time IS NOT DISTINCT FROM t.query_start_time
     AND s.user_name IS NOT DISTINCT FROM t.user_name
WHERE source <> target GROUP BY 1, 2"""

SESSION_CLIENT_ENVIRONMENT_SQL = """
WITH s AS (SELECT DISTINCT ON (session_id) * FROM sessions)
SELECT coalesce(CASE WHEN json_valid(client_environment) AND json_type(client_environment) = 'OBJECT'
                     THEN json_extract_string(client_environment, '$.OS') END, 'N/A') AS os,
       coalesce(CASE WHEN json_valid(client_environment) AND json_type(client_environment) = 'OBJECT'
                     THEN json_extract_string(client_environment, '$.APPLICATION') END, 'N/A') AS application,
       count(*) AS session_count, count(DISTINCT user_name) AS user_count
FROM s GROUP BY 1, 2"""

DAILY_COST_ANOMALIES_SQL = f"""WITH {_METERING},
d AS (SELECT warehouse_id, CAST(start_time AS DATE) AS date, sum(credits_used_compute)::DOUBLE AS compute_credits
      FROM metering GROUP BY 1, 2),
w AS (
    SELECT *, count(compute_credits) OVER h AS n, avg(compute_credits) OVER h AS mean,
           stddev_samp(compute_credits) OVER h AS stddev
    FROM d WINDOW h AS (PARTITION BY warehouse_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT warehouse_id, date, compute_credits, mean, stddev,
       CASE WHEN stddev <> 0 THEN (compute_credits - mean) / stddev END AS z
FROM w WHERE n >= 7 AND compute_credits > mean + 3 * stddev"""

DROPPED_TABLES_STILL_READ_SQL = f"""WITH {_STAGED}, {_OBJECTS},
reads AS (
    SELECT DISTINCT o.query_id, trim(o.database_name, ' ') AS d, trim(o.schema_name, ' ') AS s,
           trim(o.table_name, ' ') AS t, q.start_time
    FROM objects AS o JOIN staged AS q USING (query_id)
),
per_read AS (
    SELECT r.query_id, r.d, r.s, r.t, r.start_time,
           bool_and(c.deleted IS NOT NULL) AS all_dropped, bool_or(c.deleted <= r.start_time) AS dropped_before,
           bool_or(c.created <= r.start_time AND r.start_time < c.deleted) AS live, max(c.deleted) AS last_deleted
    FROM reads AS r JOIN catalog_tables AS c
      ON c.table_catalog = r.d AND c.table_schema = r.s AND c.table_name = r.t
    GROUP BY 1, 2, 3, 4, 5
)
SELECT d AS table_catalog, s AS table_schema, t AS table_name, count(DISTINCT query_id) AS late_reads,
       max(last_deleted) AS last_deleted, max(start_time) AS last_read
FROM per_read WHERE all_dropped AND dropped_before AND NOT coalesce(live, false) GROUP BY 1, 2, 3"""


INACTIVE_USERS_SQL = """
WITH u AS (
    SELECT * FROM (SELECT DISTINCT ON (name) * FROM catalog_users ORDER BY name, created_on DESC NULLS FIRST, user_id DESC)
    WHERE deleted_on IS NULL AND NOT coalesce(disabled, false)
),
e AS (SELECT max(start_time) AS t FROM query_history),
q AS (SELECT user_name, max(start_time) AS last_query,
             bool_or(start_time > (SELECT t FROM e) - INTERVAL 30 DAY AND start_time <= (SELECT t FROM e)) AS recent
      FROM query_history GROUP BY 1),
l AS (SELECT user_name, max(event_timestamp) AS last_login,
             bool_or(event_timestamp > (SELECT t FROM e) - INTERVAL 30 DAY AND event_timestamp <= (SELECT t FROM e)) AS recent
      FROM login_history WHERE is_success = 'YES' GROUP BY 1)
SELECT u.name, u.created_on, u.default_role, q.last_query, l.last_login
FROM u LEFT JOIN q ON q.user_name = u.name LEFT JOIN l ON l.user_name = u.name
WHERE NOT coalesce(q.recent, false) AND NOT coalesce(l.recent, false)"""


def _dup_profile(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
       '{key}' AS key_column, (SELECT count(*) FROM {table} WHERE {key} IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table}) WHERE {key} IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys"""


SOURCE_DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(_dup_profile(t, k) for t, k in [
    ("query_history", "query_id"), ("access_history", "query_id"), ("sessions", "session_id"),
    ("login_history", "event_id"), ("warehouse_metering_history", "organization_name"),
    ("rate_sheet_daily", "date"), ("remaining_balance_daily", "date"), ("catalog_tables", "table_id"),
    ("catalog_schemata", "schema_id"), ("catalog_users", "user_id"), ("catalog_warehouses", "name"),
    ("error_codes", "error_type")])

def _bad_json(col: str) -> str:
    is_array = f"CASE WHEN json_valid({col}) THEN json_type({col}) = 'ARRAY' ELSE false END"
    return f"CASE WHEN {col} IS NOT NULL AND NOT {is_array} THEN '{col}' END"


ACCESS_JSON_QUARANTINE_SQL = f"""
SELECT query_id, query_start_time, bad_columns FROM (
    SELECT query_id, query_start_time,
           list_filter([{_bad_json("direct_objects_accessed")}, {_bad_json("base_objects_accessed")},
                        {_bad_json("objects_modified")}], lambda x: x IS NOT NULL) AS bad_columns
    FROM access_history)
WHERE len(bad_columns) > 0"""

LOAD_ERROR_CODES_SQL = "SELECT error_type, error_code, description FROM error_codes"

# A single-quoted string with doubled quotes inside, as a DuckDB string literal.
_SQL_STRING_PATTERN = "'''(?:[^'']|'''')*'''"

_FINGERPRINT = (
    "trim(regexp_replace(array_to_string(list_transform(string_split("
    "regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(query_text, "
    r"'--[^\n]*', '', 'g'), "
    r"'(?s)/\*.*?\*/', '', 'g'), "
    + _SQL_STRING_PATTERN + ", '?', 'g'), "
    r"'(^|[^\pL\pN_.])\d+(?:\.\d+)?(?:[eE][+-]?\d+)?', '\1?', 'g'), "
    r"'\(\s*\?(?:\s*,\s*\?)*\s*\)', '(?)', 'g'), "
    "'\"'), lambda p, i: CASE WHEN i % 2 = 1 THEN lower(p) ELSE p END), '\"'), "
    r"'\s+', ' ', 'g'))")


SOURCE_SCAN_QUERY_HISTORY_SQL = "SELECT * FROM query_history"


USER_ACTIVITY_SESSIONS_SQL = f"""WITH {_DISTINCT_QUERIES},
q AS (SELECT user_name, query_id, warehouse_name, start_time, coalesce(end_time, start_time) AS end_time
      FROM all_queries),
f AS (
    SELECT *, CASE WHEN prev_end IS NULL OR start_time > prev_end + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
    FROM (SELECT *, max(end_time) OVER (PARTITION BY user_name ORDER BY start_time, query_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM q)
),
g AS (SELECT *, sum(new) OVER (PARTITION BY user_name ORDER BY start_time, query_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst FROM f)
SELECT user_name, min(start_time) AS burst_start, max(end_time) AS burst_end, count(*) AS query_count,
       count(DISTINCT warehouse_name) AS warehouse_count
FROM g GROUP BY user_name, burst"""


PASSWORD_SPRAY_SUSPECTS_SQL = """
WITH f AS (SELECT client_ip, event_timestamp, upper(user_name) AS u FROM login_history WHERE is_success = 'NO'),
w AS (
    SELECT client_ip, event_timestamp,
           count(DISTINCT u) OVER (PARTITION BY client_ip ORDER BY event_timestamp
                                   RANGE BETWEEN CURRENT ROW AND INTERVAL '3599999999 microseconds' FOLLOWING) AS users
    FROM f
),
first AS (SELECT client_ip, min(event_timestamp) AS window_start FROM w WHERE users >= 5 GROUP BY 1)
SELECT first.client_ip, first.window_start,
       (SELECT max(users) FROM w WHERE w.client_ip = first.client_ip AND w.event_timestamp = first.window_start)
           AS users_in_window,
       (SELECT count(*) FROM f WHERE f.client_ip = first.client_ip) AS total_failures
FROM first"""


BY_QUERY: dict[str, str] = {
    "stage_queries": STAGED_QUERIES_SQL,
    "stage_access": STAGED_ACCESS_SQL,
    "accessed_objects": ACCESSED_OBJECTS_SQL,
    "tables_per_query": TABLES_PER_QUERY_SQL,
    "daily_billable_cloud_services": DAILY_BILLABLE_CLOUD_SERVICES_SQL,
    "dim_error": DIM_ERROR_SQL,
    "dim_users": DIM_USERS_SQL,
    "dim_schema": DIM_SCHEMA_SQL,
    "dim_table": DIM_TABLE_SQL,
    "dim_sessions": DIM_SESSIONS_SQL,
    "dim_login_history": DIM_LOGIN_HISTORY_SQL,
    "dim_warehouse": DIM_WAREHOUSE_SQL,
    "dim_access_history": DIM_ACCESS_HISTORY_SQL,
    "login_failures_by_user": LOGIN_FAILURES_BY_USER_SQL,
    "client_version_mix": CLIENT_VERSION_MIX_SQL,
    "queue_time_by_warehouse": QUEUE_TIME_BY_WAREHOUSE_SQL,
    "long_running_queries": LONG_RUNNING_QUERIES_SQL,
    "usage_by_hour_of_week": USAGE_BY_HOUR_OF_WEEK_SQL,
    "rate_change_log": RATE_CHANGE_LOG_SQL,
    "balance_runway": BALANCE_RUNWAY_SQL,
    "role_table_access": ROLE_TABLE_ACCESS_SQL,
    "table_usage_daily": TABLE_USAGE_DAILY_SQL,
    "uncatalogued_objects": UNCATALOGUED_OBJECTS_SQL,
    "unused_tables": UNUSED_TABLES_SQL,
    "column_usage": COLUMN_USAGE_SQL,
    "table_lineage_edges": TABLE_LINEAGE_EDGES_SQL,
    "session_client_environment": SESSION_CLIENT_ENVIRONMENT_SQL,
    "daily_cost_anomalies": DAILY_COST_ANOMALIES_SQL,
    "dropped_tables_still_read": DROPPED_TABLES_STILL_READ_SQL,
    "inactive_users": INACTIVE_USERS_SQL,
    "source_duplicate_report": SOURCE_DUPLICATE_REPORT_SQL,
    "access_json_quarantine": ACCESS_JSON_QUARANTINE_SQL,
    "load_error_codes": LOAD_ERROR_CODES_SQL,
    "source_scan_query_history": SOURCE_SCAN_QUERY_HISTORY_SQL,
    "user_activity_sessions": USER_ACTIVITY_SESSIONS_SQL,
    "password_spray_suspects": PASSWORD_SPRAY_SUSPECTS_SQL,
}
