-- The last 30 days' cost per project, region and day beside its earlier rows. Rows are counted, not calendar days.
WITH daily AS (
    SELECT project_id, region, usage_date, CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_cost
    FROM $project_costs
    WHERE usage_date >= $as_of - 30
    GROUP BY ALL
)
SELECT *,
       lag(total_cost, 1) OVER series AS prev_day_cost,
       lag(total_cost, 7) OVER series AS week_ago_cost,
       avg(double(100 * total_cost)) OVER week / 100 AS rolling_7day_avg
FROM daily
WINDOW series AS (PARTITION BY project_id, region ORDER BY usage_date),
       week AS (PARTITION BY project_id, region ORDER BY usage_date ROWS 6 PRECEDING)
