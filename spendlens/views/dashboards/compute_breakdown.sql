-- Last week's spend per compute type and region. A row of "parts" is either a project-day or a cluster.
WITH parts AS (
    SELECT compute_type, region, project_id, cluster_id, grouping(usage_date) = 0 AS is_day,
           sum(total_cost) AS total, sum(dbu_cost) AS dbu, sum(infra_cost) AS infra
    FROM $project_costs
    WHERE usage_date >= $as_of - 7
    GROUP BY compute_type, region, GROUPING SETS ((project_id, usage_date), (cluster_id))
)
SELECT compute_type, region,
       CAST(sum(total) FILTER (WHERE is_day) AS DECIMAL(18,2)) AS total_cost,
       CAST(sum(dbu) FILTER (WHERE is_day) AS DECIMAL(18,2)) AS total_dbu_cost,
       CAST(sum(infra) FILTER (WHERE is_day) AS DECIMAL(18,2)) AS total_infra_cost,
       count(DISTINCT project_id) AS project_count,
       count(cluster_id) AS cluster_count,
       avg(double(100 * total)) FILTER (WHERE is_day) / 100 AS avg_daily_cost
FROM parts
GROUP BY compute_type, region
ORDER BY total_cost DESC, compute_type, region
