"""Reference SQL for the final output of the streaming jobs, as batch queries over the full tables."""

from spendlens.queries.common_sql import HEALTH_STATUS, NOW_SQL, POINTS, RUN_SCORE
from spendlens.queries.costs_sql import VALID_USAGE
from spendlens.queries.security_sql import ACCESS_REQUEST_OUTCOMES

STREAM_USAGE_COSTS = f"""
    SELECT project_id, usage_date, region, compute_type, CAST(sum(dbu_cost) AS DECIMAL(28,6)) AS dbu_cost,
           count(DISTINCT cluster_id) AS active_clusters
    FROM ({VALID_USAGE}) WHERE CAST(ingested_at AS DATE) - usage_date <= 7 GROUP BY ALL"""

STREAM_IDLE_CLUSTERS = f"""
    SELECT tags['ProjectID'] AS project_id, workspace_id, cluster_id, max(last_activity_time) AS last_activity_time,
           max(last_activity_time) < {NOW_SQL} - INTERVAL 24 HOUR AS is_idle
    FROM billing_usage WHERE project_id IS NOT NULL AND cluster_id IS NOT NULL AND last_activity_time IS NOT NULL
    GROUP BY ALL"""

STREAM_COST_THRESHOLD_ALERTS = f"""
    SELECT project_id, usage_date, total_cost AS daily_cost, 'cost_threshold_exceeded' AS alert_type,
           'warning' AS severity
    FROM ({POINTS}) WHERE total_cost > 1000"""

STREAM_RUN_HEALTH = f"""
    SELECT pipeline_name, CAST(start_time AS DATE) AS execution_date, count(*) AS total_executions,
           sum({RUN_SCORE}) / count(*) AS success_rate, count(error_message) AS error_count,
           max(start_time) AS last_execution, {HEALTH_STATUS} AS health_status
    FROM run_logs GROUP BY pipeline_name, execution_date"""

STREAM_HOURLY_ACCESS = """
    SELECT user_id, date_trunc('hour', accessed_at) AS hour_start, count(DISTINCT audit_id) AS hourly_requests,
           count(DISTINCT audit_id) FILTER (action = 'data_export') AS data_exports
    FROM audit_logs GROUP BY ALL"""

STREAM_ACCESS_DECISIONS = f"""
    SELECT target_user, project_id, request_id, request_type,
           IF(request_type = 'grant', coalesce(permission_level, 'read'), NULL) AS permission_level,
           requested_by, requested_at
    FROM ({ACCESS_REQUEST_OUTCOMES}) WHERE outcome = 'success'
    QUALIFY row_number() OVER (PARTITION BY target_user, project_id ORDER BY requested_at DESC, request_id DESC) = 1"""
