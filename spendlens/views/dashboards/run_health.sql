-- Each job stage's last week of runs, on the alerting scale and with the dashboard's finer grade.
WITH totals AS (
    SELECT pipeline_name,
           count(*) AS total_executions,
           sum(CASE status WHEN 'success' THEN 1D WHEN 'partial' THEN 0.5D ELSE 0D END) AS successful_executions,
           avg(double(100 * execution_time_seconds)) / 100 AS avg_execution_time,
           max(execution_time_seconds) AS max_execution_time,
           sum(rows_processed) AS total_rows_processed,
           max(start_time) AS last_execution,
           count(error_message) AS error_count
    FROM $run_logs
    WHERE start_day >= $as_of - 7
    GROUP BY pipeline_name
)
SELECT *,
       successful_executions / total_executions AS success_rate,
       error_count / total_executions AS error_rate,
       100 * success_rate AS success_rate_pct,
       CASE WHEN success_rate >= 0.95 THEN 'healthy' WHEN success_rate >= 0.8 THEN 'warning' ELSE 'critical' END
           AS health_status,
       CASE WHEN success_rate >= 0.95 THEN 'excellent' WHEN success_rate >= 0.9 THEN 'good'
            WHEN success_rate >= 0.8 THEN 'fair' ELSE 'poor' END AS grade
FROM totals
