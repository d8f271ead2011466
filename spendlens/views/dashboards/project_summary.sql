-- Last week's spend and volatility per project and region, with the project's open anomalies and forecast.
WITH parts AS (
    SELECT project_id, region, usage_date, cluster_id,
           IF(grouping(usage_date) = 0, CAST(sum(total_cost) AS DECIMAL(18,2)), NULL) AS total,
           IF(grouping(usage_date) = 0, sum(dbu_cost), NULL) AS dbu,
           IF(grouping(usage_date) = 0, sum(infra_cost), NULL) AS infra
    FROM $project_costs
    WHERE usage_date >= $as_of - 7
    GROUP BY project_id, region, GROUPING SETS ((usage_date), (cluster_id))
), spend AS (
    SELECT project_id, region,
           count(usage_date) AS days_with_data,
           CAST(sum(total) AS DECIMAL(18,2)) AS total_cost_7d,
           CAST(sum(dbu) AS DECIMAL(18,2)) AS total_dbu_cost_7d,
           CAST(sum(infra) AS DECIMAL(18,2)) AS total_infra_cost_7d,
           avg(double(100 * total)) / 100 AS avg_daily_cost,
           max(total) AS max_daily_cost,
           min(total) AS min_daily_cost,
           stddev_samp(double(100 * total)) / 100 AS cost_stddev,
           count(cluster_id) AS active_clusters,
           max(usage_date) AS last_usage_date
    FROM parts
    GROUP BY project_id, region
), findings AS (
    SELECT project_id, count(*) AS found, count_if(severity IN ('high', 'critical')) AS urgent,
           max(detected_at) AS last_anomaly_date
    FROM $anomalies
    WHERE status = 'open' AND usage_date >= $as_of - 7
    GROUP BY project_id
), outlook AS (
    SELECT project_id,
           avg(double(100 * predicted_cost)) / 100 AS avg_forecasted_cost,
           CAST(sum(predicted_cost) AS DECIMAL(18,2)) AS total_forecasted_cost,
           min(predicted_cost) AS min_forecasted_cost,
           max(predicted_cost) AS max_forecasted_cost
    FROM $forecasts
    WHERE forecast_date BETWEEN $as_of AND $as_of + 7
    GROUP BY project_id
)
SELECT spend.*, coalesce(found, 0) AS anomaly_count, coalesce(urgent, 0) AS high_severity_anomalies, last_anomaly_date,
       avg_forecasted_cost, total_forecasted_cost, min_forecasted_cost, max_forecasted_cost,
       IF(avg_forecasted_cost > 0 AND avg_daily_cost > 0,
          100 * (avg_forecasted_cost - avg_daily_cost) / avg_daily_cost, NULL) AS forecasted_change_pct,
       IF(cost_stddev > 0 AND avg_daily_cost > 0, 100 * cost_stddev / avg_daily_cost, 0) AS cost_volatility_pct
FROM spend
LEFT JOIN findings ON spend.project_id = findings.project_id
LEFT JOIN outlook ON spend.project_id = outlook.project_id
ORDER BY total_cost_7d DESC, project_id, region
