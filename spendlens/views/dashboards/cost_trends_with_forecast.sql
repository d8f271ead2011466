-- Each project's last 30 days with changes and rolling means, followed by its forecasts.
WITH parts AS (
    SELECT project_id, usage_date, region, compute_type, max(total_cost) AS largest,
           sum(total_cost) AS total_cost, sum(dbu_cost) AS dbu_cost, sum(infra_cost) AS infra_cost
    FROM $project_costs
    WHERE usage_date >= $as_of - 30
    GROUP BY project_id, usage_date, region, compute_type
), daily AS (
    SELECT project_id, usage_date, max(struct(largest, region, compute_type)) AS costliest,
           CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_cost,
           CAST(sum(dbu_cost) AS DECIMAL(18,2)) AS dbu_cost,
           CAST(sum(infra_cost) AS DECIMAL(18,2)) AS infra_cost
    FROM parts
    GROUP BY project_id, usage_date
), trends AS (
    SELECT project_id, usage_date, 'actual' AS data_type, costliest.region, costliest.compute_type,
           total_cost, dbu_cost, infra_cost,
           lag(total_cost, 1) OVER (PARTITION BY project_id ORDER BY usage_date) AS prev_day_cost,
           lag(total_cost, 7) OVER (PARTITION BY project_id ORDER BY usage_date) AS week_ago_cost,
           avg(double(100 * total_cost)) OVER (PARTITION BY project_id ORDER BY usage_date ROWS 6 PRECEDING) / 100
               AS rolling_7day_avg,
           avg(double(100 * total_cost)) OVER (PARTITION BY project_id ORDER BY usage_date ROWS 29 PRECEDING) / 100
               AS rolling_30day_avg
    FROM daily
)
SELECT *,
       IF(prev_day_cost > 0, 100 * double(total_cost - prev_day_cost) / prev_day_cost, NULL) AS day_over_day_change_pct,
       IF(week_ago_cost > 0, 100 * double(total_cost - week_ago_cost) / week_ago_cost, NULL)
           AS week_over_week_change_pct,
       NULL AS confidence_lower, NULL AS confidence_upper
FROM trends
UNION ALL
SELECT project_id, forecast_date, 'forecast', NULL AS region, NULL AS compute_type,
       predicted_cost, NULL AS dbu_cost, NULL AS infra_cost, NULL AS prev_day_cost, NULL AS week_ago_cost,
       NULL AS rolling_7day_avg, NULL AS rolling_30day_avg,
       NULL AS day_over_day_change_pct, NULL AS week_over_week_change_pct, confidence_lower, confidence_upper
FROM $forecasts
WHERE forecast_date BETWEEN $as_of AND $as_of + 7
