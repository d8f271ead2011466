-- The last 30 days' open anomalies on days that have costs, with the region and compute type of the costliest row.
WITH parts AS (
    SELECT project_id, usage_date, region, compute_type, max(total_cost) AS largest
    FROM $project_costs
    WHERE usage_date >= $as_of - 30
    GROUP BY ALL
), daily AS (
    SELECT project_id, usage_date, max(struct(largest, region, compute_type)) AS costliest
    FROM parts
    GROUP BY ALL
)
SELECT anomaly_id, found.project_id, found.usage_date, actual_cost, expected_cost, anomaly_score, anomaly_type,
       severity, description, detected_at, status, costliest.region, costliest.compute_type
FROM $anomalies AS found
JOIN daily ON found.project_id <=> daily.project_id AND found.usage_date <=> daily.usage_date
WHERE status = 'open' AND found.usage_date >= $as_of - 30
