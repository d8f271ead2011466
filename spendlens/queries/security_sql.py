"""Reference SQL for the security queries. Generated IDs, free text and approximate columns are omitted."""

from spendlens.queries.common_sql import NOW_SQL, day, cast_money
from spendlens.queries.defaults import USER

_PROTECTED = ("project_costs", "anomalies", "forecasts", "optimization_recommendations")
_USERS = "SELECT DISTINCT user_id FROM user_permissions WHERE user_id IS NOT NULL"
_USER_PROJECT_WINDOW = (
    "(PARTITION BY user_id, project_id ORDER BY valid_from NULLS FIRST, request_id)"
)


def has_access_sql(user_expr: str, project_expr: str) -> str:
    return f"""EXISTS (FROM user_permissions g WHERE g.is_active AND g.user_id = {user_expr}
                       AND (g.project_id = {project_expr} OR g.permission_level = 'admin'))"""


ACCESS_REQUEST_OUTCOMES = f"""
    SELECT *, CASE WHEN coalesce(request_type, '') NOT IN ('grant', 'revoke') THEN 'invalid'
                   WHEN target_user IS NULL OR project_id IS NULL THEN 'invalid'
                   WHEN {has_access_sql("requested_by", "NULL")} THEN 'success' ELSE 'denied' END AS outcome
    FROM access_requests"""

ACCESS_REQUEST_JOB = f"""
    WITH calls AS (
        SELECT target_user, project_id, list(r ORDER BY requested_at, request_id) AS made,
               list(r ORDER BY requested_at, request_id) FILTER (request_type = 'grant') AS grants
        FROM ({ACCESS_REQUEST_OUTCOMES}) r WHERE outcome = 'success' GROUP BY ALL)
    SELECT coalesce(user_id, target_user) AS user_id, coalesce(p.project_id, c.project_id) AS project_id,
           IF(grants IS NULL, permission_level, coalesce(grants[-1].permission_level, 'read')) AS permission_level,
           coalesce(granted_at, grants[1].requested_at) AS granted_at,
           IF(grants IS NULL, granted_by, grants[-1].requested_by) AS granted_by,
           IF(made IS NULL, is_active, made[-1].request_type = 'grant') AS is_active
    FROM user_permissions p FULL JOIN calls c ON user_id = target_user AND p.project_id = c.project_id
    WHERE p.granted_at IS NOT NULL OR grants IS NOT NULL"""

PERMISSION_HISTORY_JOB = f"""
    WITH events AS (
        SELECT user_id, project_id, [permission_level] AS level, is_active IS TRUE AS active
        FROM user_permissions WHERE user_id IS NOT NULL AND project_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id, project_id
                                   ORDER BY active DESC, granted_at DESC, permission_level DESC NULLS LAST) = 1
        UNION ALL BY NAME
        SELECT target_user AS user_id, project_id, request_type = 'grant' AS active,
               IF(active, [coalesce(permission_level, 'read')], NULL) AS level,
               requested_at AS valid_from, request_id, requested_by AS changed_by
        FROM ({ACCESS_REQUEST_OUTCOMES}) WHERE outcome = 'success'),
    states AS (SELECT *, last_value(level IGNORE NULLS) OVER {_USER_PROJECT_WINDOW} AS held FROM events),
    changes AS (
        FROM states WHERE held IS NOT NULL
        QUALIFY (held, active) IS DISTINCT FROM lag((held, active)) OVER {_USER_PROJECT_WINDOW})
    SELECT user_id, project_id, CAST(row_number() OVER {_USER_PROJECT_WINDOW} AS INT) AS version, held[1] AS permission_level,
           active AS is_active, valid_from, lead(valid_from) OVER {_USER_PROJECT_WINDOW} AS valid_to, request_id, changed_by
    FROM changes"""

SECURITY_MAINTENANCE_JOB = f"""
    SELECT * EXCLUDE (lapses) REPLACE (IF(lapses, false, is_active) AS is_active),
           coalesce(lapses AND is_active, false) AS deactivated
    FROM (SELECT *, permission_level != 'admin'
                    AND (SELECT max(accessed_at) FROM audit_logs a WHERE a.user_id = p.user_id) < {day(-90)} AS lapses
          FROM user_permissions p)"""

SECURITY_RETENTION_PURGE = f"""
    SELECT table_name, CAST(moment AS DATE) AS event_date, count(*) FILTER (expired IS NOT TRUE) AS kept_rows,
           count(*) FILTER (expired) AS deleted_rows
    FROM (SELECT 'audit_logs' AS table_name, accessed_at AS moment, accessed_at < {day(-90)} AS expired FROM audit_logs
          UNION ALL
          SELECT 'security_alerts', created_at, created_at < {day(-30)} AND status = 'resolved' FROM security_alerts)
    GROUP BY ALL"""

VISIBLE_COST_ROWS = (
    f"FROM project_costs r WHERE {has_access_sql(repr(USER), 'r.project_id')}"
)

AUDITED_READ = " UNION ALL ".join(
    f"""SELECT '{USER}' AS user_id, 'dashboard_view' AS action, '{table}' AS resource_type,
               project_id AS resource_id, NULL AS ip_address, NULL AS user_agent, {NOW_SQL} AS accessed_at
        FROM {table} r WHERE {has_access_sql(repr(USER), "r.project_id")}"""
    for table in ("project_costs", "anomalies")
)

ROW_POLICY_STATUS = " UNION ALL ".join(
    f"""SELECT *, IF(visible_rows > 0, 'ACTIVE', 'NOT_APPLIED') AS status FROM (
            SELECT user_id, '{table}' AS table_name,
                   (SELECT CAST(coalesce(sum(size), 0) AS BIGINT)
                    FROM (SELECT project_id, count(*) AS size FROM {table} GROUP BY ALL) r
                    WHERE {has_access_sql("u.user_id", "r.project_id")}) AS visible_rows
            FROM ({_USERS}) u)""" for table in _PROTECTED
)

URGENT_ANOMALY_DIGEST = f"""
    SELECT user_id, count(*) AS anomaly_count, count(*) FILTER (severity = 'critical') AS critical_count,
           count(DISTINCT project_id) AS project_count, {cast_money("sum(actual_cost - expected_cost)")} AS excess_cost,
           first(anomaly_id ORDER BY actual_cost - expected_cost DESC NULLS LAST, anomaly_id DESC) AS top_anomaly_id
    FROM ({_USERS}) u, anomalies r
    WHERE status = 'open' AND severity IN ('high', 'critical') AND usage_date >= {day(-7)}
      AND {has_access_sql("u.user_id", "r.project_id")}
    GROUP BY user_id"""

ACCESS_WITHOUT_GRANT = f"""
    SELECT *, EXISTS (FROM user_permissions p WHERE p.user_id = a.user_id AND p.project_id = a.project_id) AS had_grant
    FROM (SELECT user_id, resource_id AS project_id, count(*) AS access_count,
                 count(*) FILTER (action = 'data_export') AS export_count, max(accessed_at) AS last_access
          FROM audit_logs WHERE accessed_at >= {day(-30)} AND resource_id IS NOT NULL GROUP BY ALL) a
    WHERE NOT {has_access_sql("a.user_id", "a.project_id")}"""

MASKED_AUDIT_LOGS = """
    SELECT audit_id, regexp_replace(user_id, '(?s)@.*', '@***') AS masked_user_id, action, resource_type, resource_id,
           nullif(regexp_extract(ip_address, '^[^.]*[.][^.]*'), '') || '.***.***' AS masked_ip_address,
           regexp_extract(user_agent, '^[^ ]*') || ' ***' AS masked_user_agent, accessed_at
    FROM audit_logs"""

_EVENTS = """
    SELECT *, CAST(accessed_at AS DATE) AS access_date, CAST(hour(accessed_at) AS INT) AS access_hour FROM audit_logs"""
RECENT_ACCESS_LOG = f"{_EVENTS} WHERE access_date >= {day(-7)}"

ACCESS_PATTERNS = f"""
    SELECT user_id, action, resource_type, CAST(sum(events) AS BIGINT) AS access_count,
           min(earliest) AS first_access, max(latest) AS last_access, count(*) AS unique_days
    FROM (SELECT user_id, action, resource_type, access_date, count(*) AS events, min(accessed_at) AS earliest,
                 max(accessed_at) AS latest
          FROM ({_EVENTS}) WHERE access_date >= {day(-30)} GROUP BY ALL)
    GROUP BY ALL"""

SUSPICIOUS_ACTIVITY = f"""
    WITH hours AS (SELECT user_id, access_date, access_hour, count(*) AS x FROM ({RECENT_ACCESS_LOG}) GROUP BY ALL),
    users AS (
        SELECT user_id, count(*) AS n, sum(x) AS s, n * (n * sum(x * x) - s * s) AS spread, stddev_samp(x) AS deviation
        FROM hours GROUP BY user_id)
    SELECT user_id, access_date, access_hour, x AS hourly_requests, s / n AS avg_hourly_requests,
           deviation AS stddev_hourly_requests,
           IF((n * x - s) * (n * x - s) * (n - 1) > 4 * spread, 'HIGH', 'MEDIUM') AS activity_level
    FROM hours JOIN users USING (user_id) WHERE n * x > s AND (n * x - s) * (n * x - s) * (n - 1) > spread"""

MONTHLY_SECURITY_REPORT = f"""
    SELECT CAST(date_trunc('month', access_date) AS DATE) AS report_month, count(DISTINCT user_id) AS active_users,
           count(*) AS total_access_events, count(DISTINCT resource_type) AS resource_types_accessed,
           count(*) FILTER (action = 'dashboard_view') AS dashboard_views,
           count(*) FILTER (action = 'data_export') AS data_exports,
           count(*) FILTER (action = 'anomaly_acknowledge') AS anomaly_acknowledgments
    FROM ({_EVENTS}) WHERE access_date >= {day(0)} - INTERVAL 12 MONTH GROUP BY ALL"""

APPROX_ROLLING_ACTIVE_USERS = (
    f"SELECT access_date, count(*) AS event_count FROM ({_EVENTS}) GROUP BY ALL"
)

PERMISSION_TRAIL = (
    "SELECT *, IF(is_active, 'ACTIVE', 'REVOKED') AS status FROM user_permissions"
)

ORPHANED_PERMISSIONS = """
    SELECT user_id, project_id, permission_level, granted_at
    FROM user_permissions ANTI JOIN project_costs USING (project_id) WHERE is_active"""

EXCESSIVE_PERMISSIONS = """
    SELECT user_id, count(DISTINCT project_id) AS project_count,
           count(*) FILTER (permission_level = 'admin') AS admin_permissions, max(granted_at) AS last_permission_granted
    FROM user_permissions WHERE is_active GROUP BY ALL HAVING project_count > 10 OR admin_permissions > 0"""

SECURITY_ALERT_JOB = f"""
    SELECT alert_type, user_id, count(*) AS findings, 'medium' AS severity, 'open' AS status, {NOW_SQL} AS created_at
    FROM (SELECT 'suspicious_activity' AS alert_type, user_id FROM ({SUSPICIOUS_ACTIVITY})
          UNION ALL SELECT 'orphaned_permission', user_id FROM ({ORPHANED_PERMISSIONS})
          UNION ALL SELECT 'excessive_permissions', user_id FROM ({EXCESSIVE_PERMISSIONS}))
    WHERE user_id IS NOT NULL GROUP BY alert_type, user_id"""

ADMIN_DELEGATION_CHAINS = """
    WITH RECURSIVE appointed AS (
        FROM user_permissions WHERE is_active AND permission_level = 'admin' AND user_id IS NOT NULL),
    chains AS (
        SELECT user_id, 1 AS depth FROM appointed WHERE granted_by = 'system'
        UNION
        SELECT a.user_id, depth + 1 FROM chains c JOIN appointed a ON a.granted_by = c.user_id
        WHERE depth < (SELECT count(*) FROM appointed))
    SELECT user_id, min(depth) AS chain_depth, chain_depth IS NOT NULL AS is_traceable,
           (SELECT count(*) FROM user_permissions g WHERE g.is_active AND g.granted_by = a.user_id) AS grants_issued
    FROM appointed a LEFT JOIN chains USING (user_id) GROUP BY user_id"""
