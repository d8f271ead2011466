-- Last week's spend and reach per region. A row of "parts" is a project-day, a cluster or a compute type.
WITH parts AS (
    SELECT region, project_id, usage_date, cluster_id, compute_type, grouping(usage_date) = 0 AS is_day,
           sum(total_cost) AS total, sum(dbu_cost) AS dbu, sum(infra_cost) AS infra
    FROM $project_costs
    WHERE usage_date >= $as_of - 7
    GROUP BY region, GROUPING SETS ((project_id, usage_date), (cluster_id), (compute_type))
)
SELECT region,
       count(DISTINCT project_id) AS project_count,
       CAST(sum(total) FILTER (WHERE is_day) AS DECIMAL(18,2)) AS total_cost_7d,
       CAST(sum(dbu) FILTER (WHERE is_day) AS DECIMAL(18,2)) AS total_dbu_cost_7d,
       CAST(sum(infra) FILTER (WHERE is_day) AS DECIMAL(18,2)) AS total_infra_cost_7d,
       avg(double(100 * total)) FILTER (WHERE is_day) / 100 AS avg_daily_cost_per_project,
       count(cluster_id) AS total_clusters,
       count(compute_type) AS compute_types_used,
       max(usage_date) AS last_activity_date
FROM parts
GROUP BY region
ORDER BY total_cost_7d DESC, region
