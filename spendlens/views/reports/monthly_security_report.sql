-- Users, events and key actions per calendar month for a year, newest first. The oldest month is partial.
WITH kinds AS (
    SELECT trunc(access_day, 'month') AS report_month, user_id, resource_type, action, count(*) AS events
    FROM $audit_logs
    WHERE access_day >= add_months($as_of, -12)
    GROUP BY ALL
)
SELECT report_month,
       count(DISTINCT user_id) AS active_users,
       sum(events) AS total_access_events,
       count(DISTINCT resource_type) AS resource_types_accessed,
       sum(IF(action = 'dashboard_view', events, 0)) AS dashboard_views,
       sum(IF(action = 'data_export', events, 0)) AS data_exports,
       sum(IF(action = 'anomaly_acknowledge', events, 0)) AS anomaly_acknowledgments
FROM kinds
GROUP BY report_month
ORDER BY report_month DESC
