-- Last week's hours in which a user made over one (MEDIUM) or two (HIGH) deviations more requests than usual.
-- Both sides of that test are squared and multiplied out into whole numbers, so a tie is never taken for an excess.
WITH hours AS (
    SELECT user_id, access_day AS access_date, int(pmod(unix_seconds(accessed_at), 86400) DIV 3600) AS access_hour,
           count(*) AS hourly_requests, CAST(count(*) AS DECIMAL(14,0)) AS requests
    FROM $audit_logs
    WHERE access_day >= $as_of - 7
    GROUP BY ALL
), moments AS (
    SELECT *, count(*) OVER own AS size, sum(requests) OVER own AS total, sum(requests * requests) OVER own AS squares
    FROM hours
    WINDOW own AS (PARTITION BY user_id)
), gaps AS (
    SELECT *, size * requests - total AS gap, size * squares - total * total AS spread
    FROM moments
)
SELECT user_id, access_date, access_hour, hourly_requests,
       double(total) / size AS avg_hourly_requests,
       sqrt(try_divide(double(spread), size * (size - 1))) AS stddev_hourly_requests,
       IF(gap * gap * (size - 1) > 4 * size * spread, 'HIGH', 'MEDIUM') AS activity_level
FROM gaps
WHERE gap > 0 AND gap * gap * (size - 1) > size * spread
ORDER BY hourly_requests DESC, user_id, access_date, access_hour
