-- For every user and protected table, the number of rows that they may see.
-- An admin's scope is the null project, which is also the rollup's total, so no admin is paired with every project.
WITH sizes AS (
    SELECT project_id, sum(cost) AS costs, sum(anomaly) AS anomalies, sum(forecast) AS forecasts, sum(advice) AS advice
    FROM (
        SELECT project_id, count(*), 0, 0, 0 FROM $project_costs GROUP BY project_id
        UNION ALL SELECT project_id, 0, count(*), 0, 0 FROM $anomalies GROUP BY project_id
        UNION ALL SELECT project_id, 0, 0, count(*), 0 FROM $forecasts GROUP BY project_id
        UNION ALL SELECT project_id, 0, 0, 0, count(*) FROM $optimization_recommendations GROUP BY project_id
    ) AS counted (project_id, cost, anomaly, forecast, advice)
    GROUP BY ROLLUP (project_id)
    HAVING project_id IS NOT NULL OR grouping(project_id) = 1
), users AS (
    SELECT user_id AS holder, count_if(is_active AND permission_level = 'admin') > 0 AS is_admin
    FROM $user_permissions
    WHERE user_id IS NOT NULL
    GROUP BY user_id
), scopes AS (
    SELECT DISTINCT user_id, IF(is_admin, NULL, project_id) AS scope
    FROM $user_permissions
    JOIN users ON user_id <=> holder
    WHERE is_active AND (is_admin OR project_id IS NOT NULL)
), seen AS (
    SELECT user_id, sum(costs) AS project_costs, sum(anomalies) AS anomalies, sum(forecasts) AS forecasts,
           sum(advice) AS optimization_recommendations
    FROM (
        SELECT user_id, costs, anomalies, forecasts, advice FROM scopes JOIN sizes ON scope <=> project_id
        UNION ALL SELECT holder, 0, 0, 0, 0 FROM users
    )
    GROUP BY user_id
)
SELECT *, IF(visible_rows > 0, 'ACTIVE', 'NOT_APPLIED') AS status
FROM seen
UNPIVOT (visible_rows FOR table_name IN (project_costs, anomalies, forecasts, optimization_recommendations))
