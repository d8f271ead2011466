-- Last week's access events with their UTC day and hour, newest first.
SELECT audit_id, user_id, action, resource_type, resource_id, ip_address, user_agent, accessed_at,
       access_day AS access_date, int(pmod(unix_seconds(accessed_at), 86400) DIV 3600) AS access_hour
FROM $audit_logs
WHERE access_day >= $as_of - 7
ORDER BY accessed_at DESC, audit_id
