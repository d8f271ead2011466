"""Reference SQL for the monitoring queries. Generated IDs, free-text columns and approximate values are excluded."""

from spendlens.queries.common_sql import (
    HEALTH_STATUS,
    NOW_SQL,
    POINTS,
    RUN_SCORE,
    day,
    cast_money,
)

_RUNS = f"""
    SELECT *, CAST(start_time AS DATE) AS execution_date, execution_time_seconds AS seconds, {RUN_SCORE} AS score
    FROM run_logs"""

RUN_HEALTH = f"""
    SELECT pipeline_name, count(*) AS total_executions, sum(score) AS successful_executions,
           avg(seconds) AS avg_execution_time, max(seconds) AS max_execution_time,
           CAST(sum(rows_processed) AS BIGINT) AS total_rows_processed, max(start_time) AS last_execution,
           count(error_message) AS error_count, sum(score) / count(*) AS success_rate,
           error_count / count(*) AS error_rate, 100 * success_rate AS success_rate_pct,
           {HEALTH_STATUS} AS health_status,
           CASE health_status WHEN 'healthy' THEN 'excellent' WHEN 'critical' THEN 'poor'
                              ELSE IF(success_rate >= 0.9, 'good', 'fair') END AS grade
    FROM ({_RUNS}) WHERE execution_date >= {day(-7)} GROUP BY pipeline_name"""

RUN_PERFORMANCE_DAILY = f"""
    SELECT pipeline_name, execution_date, count(*) AS execution_count, avg(seconds) AS avg_execution_time,
           max(seconds) AS max_execution_time, min(seconds) AS min_execution_time,
           CAST(sum(rows_processed) AS BIGINT) AS total_rows_processed,
           count(*) FILTER (status = 'success') AS successful_executions,
           count(*) FILTER (status = 'failed') AS failed_executions,
           count(*) FILTER (status = 'partial') AS partial_executions
    FROM ({_RUNS}) WHERE execution_date >= {day(-30)} GROUP BY ALL"""

RUN_SLA_COMPLIANCE = f"""
    SELECT pipeline_name, count(*) AS days_with_runs, count(*) FILTER (failing) AS low_success_days,
           count(*) FILTER (noisy) AS high_error_days, count(*) FILTER (slow) AS slow_mean_days,
           count(*) FILTER (stalled) AS slow_max_days,
           count(*) FILTER (NOT (failing OR noisy OR slow OR stalled)) AS compliant_days,
           100 * compliant_days / days_with_runs AS compliance_pct
    FROM (SELECT pipeline_name, 20 * sum(score) < 19 * count(*) AS failing,
                 20 * count(error_message) > count(*) AS noisy,
                 coalesce(sum(seconds) > 300 * count(seconds), false) AS slow,
                 coalesce(max(seconds) > 900, false) AS stalled
          FROM ({_RUNS}) WHERE execution_date >= {day(-30)} GROUP BY pipeline_name, execution_date)
    GROUP BY pipeline_name"""

APPROX_RUN_TIME_PERCENTILES = f"""
    SELECT pipeline_name, count(*) AS run_count FROM ({_RUNS}) WHERE seconds IS NOT NULL GROUP BY ALL"""

DATA_FRESHNESS = f"""
    SELECT table_name, max(written) AS last_update,
           (epoch_us({NOW_SQL}) - epoch_us(last_update)) / 3.6e9 AS hours_since_update,
           hours_since_update <= 2 AS is_fresh
    FROM (SELECT 'project_costs' AS table_name, updated_at AS written FROM project_costs
          UNION ALL SELECT 'anomalies', detected_at FROM anomalies
          UNION ALL SELECT 'forecasts', created_at FROM forecasts)
    GROUP BY table_name"""

COST_THRESHOLD_BREACHES = f"""
    SELECT project_id, usage_date, total_cost AS daily_cost, {cast_money("1000")} AS threshold
    FROM ({POINTS}) WHERE usage_date = {day(-1)} AND total_cost > 1000"""

_CHECKS = f"WITH stages AS ({RUN_HEALTH}), watched AS ({DATA_FRESHNESS}), breaches AS ({COST_THRESHOLD_BREACHES})"

HEALTH_MONITORING_JOB = f"""
    {_CHECKS}
    SELECT *, IF(alert_type = 'pipeline_failure', 'critical', 'warning') AS severity, {NOW_SQL} AS created_at
    FROM (SELECT IF(success_rate < 0.8, 'pipeline_failure', 'pipeline_warning') AS alert_type,
                 pipeline_name AS subject, success_rate AS measure FROM stages WHERE success_rate < 0.95
          UNION ALL SELECT 'data_staleness', table_name, hours_since_update FROM watched WHERE NOT is_fresh
          UNION ALL SELECT 'cost_threshold_exceeded', project_id, daily_cost FROM breaches)"""

HEALTH_REPORT = f"""
    {_CHECKS}
    SELECT {NOW_SQL} AS generated_at,
           (SELECT arg_min(health_status, success_rate) FROM stages) AS run_status,
           ARRAY(SELECT struct_pack(name := pipeline_name, status := health_status, success_rate,
                                    total_executions, error_count) FROM stages ORDER BY pipeline_name) AS runs,
           IF(EXISTS (FROM watched WHERE NOT is_fresh), 'stale', 'fresh') AS freshness_status,
           ARRAY(SELECT struct_pack(table_name, last_update, is_fresh) FROM watched ORDER BY table_name) AS freshness,
           EXISTS (FROM breaches) AS threshold_exceeded,
           ARRAY(SELECT struct_pack(project_id, daily_cost) FROM breaches ORDER BY project_id) AS high_cost_projects,
           (SELECT count(*) FROM ({HEALTH_MONITORING_JOB})) AS alert_count"""

HEALTH_RECOMMENDATIONS = f"""
    {_CHECKS}
    SELECT 'pipeline_optimization' AS recommendation_type, pipeline_name AS subject, 'high' AS priority
    FROM stages WHERE success_rate < 0.8
    UNION SELECT 'performance_optimization', pipeline_name, 'medium'
    FROM stages WHERE success_rate >= 0.8 AND avg_execution_time > 300
    UNION SELECT 'data_freshness', NULL, 'high' FROM watched WHERE NOT is_fresh
    UNION SELECT 'cost_optimization', NULL, 'medium' FROM breaches"""

STATUS_CHECKS = f"""
    SELECT (SELECT max(updated_at) FROM project_costs) AS last_cost_update,
           (SELECT count(*) FROM run_logs WHERE start_time >= {day(-1)}) AS recent_runs,
           (SELECT count(*) FROM anomalies WHERE detected_at >= {day(-7)}) AS recent_anomalies,
           (SELECT count(*) FROM forecasts WHERE forecast_date >= {day(0)}) AS upcoming_forecasts"""

RUN_FAILURE_INCIDENTS = """
    WITH runs AS (
        SELECT *, count(*) FILTER (status = 'success') OVER (
                      PARTITION BY pipeline_name ORDER BY start_time, log_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS successes_before
        FROM (SELECT DISTINCT * FROM run_logs)),
    stretches AS (
        SELECT *, count(*) FILTER (status = 'failed') OVER stretch AS failed_runs,
               max(start_time) FILTER (status = 'success') OVER stretch AS recovered_at
        FROM runs WINDOW stretch AS (PARTITION BY pipeline_name, successes_before))
    SELECT pipeline_name, log_id AS first_log_id, start_time AS started_at, error_message AS first_error, failed_runs,
           recovered_at, (epoch_us(recovered_at) - epoch_us(start_time)) / 1e6 AS recovery_seconds
    FROM stretches WHERE status = 'failed'
    QUALIFY row_number() OVER (PARTITION BY pipeline_name, successes_before ORDER BY start_time, log_id) = 1"""
