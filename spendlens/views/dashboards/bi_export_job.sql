-- The last 30 days' cost rows, each with its project's anomaly, forecast and savings figures, or nulls.
WITH findings AS (
    SELECT project_id, count(*) AS anomaly_count, count_if(severity IN ('high', 'critical')) AS high_severity_anomalies
    FROM $anomalies
    WHERE usage_date >= $as_of - 7
    GROUP BY project_id
), outlook AS (
    SELECT project_id, avg(double(100 * predicted_cost)) / 100 AS avg_forecasted_cost,
           CAST(sum(predicted_cost) AS DECIMAL(18,2)) AS total_forecasted_cost
    FROM $forecasts
    WHERE forecast_date >= $as_of
    GROUP BY project_id
), savings AS (
    SELECT project_id, CAST(sum(potential_savings) AS DECIMAL(18,2)) AS potential_savings,
           count(*) AS recommendation_count
    FROM $optimization_recommendations
    WHERE status = 'pending'
    GROUP BY project_id
), figures AS (
    SELECT * FROM findings FULL JOIN outlook USING (project_id) FULL JOIN savings USING (project_id)
)
SELECT costs.project_id, usage_date, workspace_id, region, dbu_cost, infra_cost, total_cost, compute_type, cluster_id,
       environment, team, created_at, updated_at, anomaly_count, high_severity_anomalies,
       avg_forecasted_cost, total_forecasted_cost, potential_savings, recommendation_count
FROM $project_costs AS costs
LEFT JOIN figures ON costs.project_id <=> figures.project_id
WHERE usage_date >= $as_of - 30
