-- The last 30 days' anomalies with the region and compute type of the day's costliest row, deviation and rank.
WITH parts AS (
    SELECT project_id, usage_date, region, compute_type, max(total_cost) AS largest
    FROM $project_costs
    WHERE usage_date >= $as_of - 30
    GROUP BY project_id, usage_date, region, compute_type
), daily AS (
    SELECT project_id, usage_date, max(struct(largest, region, compute_type)) AS costliest
    FROM parts
    GROUP BY project_id, usage_date
)
SELECT anomaly_id, found.project_id, found.usage_date, actual_cost, expected_cost, anomaly_score, anomaly_type,
       severity, description, detected_at, status, costliest.region, costliest.compute_type,
       IF(expected_cost > 0, 100 * double(actual_cost - expected_cost) / expected_cost, NULL) AS cost_deviation_pct,
       CASE severity WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 WHEN 'critical' THEN 4 ELSE 0 END
           AS severity_score
FROM $anomalies AS found
LEFT JOIN daily ON found.project_id <=> daily.project_id AND found.usage_date <=> daily.usage_date
WHERE found.usage_date >= $as_of - 30
ORDER BY detected_at DESC, severity_score DESC, anomaly_id
