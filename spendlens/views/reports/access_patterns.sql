-- How often, and on how many of the last 30 days, each user did each thing with each kind of resource.
WITH days AS (
    SELECT user_id, action, resource_type, count(*) AS events, min(accessed_at) AS earliest, max(accessed_at) AS latest
    FROM $audit_logs
    WHERE access_day >= $as_of - 30
    GROUP BY user_id, action, resource_type, access_day
)
SELECT user_id, action, resource_type,
       sum(events) AS access_count, min(earliest) AS first_access, max(latest) AS last_access, count(*) AS unique_days
FROM days
GROUP BY ALL
ORDER BY access_count DESC, user_id, action, resource_type
