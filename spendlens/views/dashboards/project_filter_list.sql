-- The pairs of project and region that were active in the last 30 days, for dashboard filters.
SELECT project_id, region, max(usage_date) AS last_activity, count(DISTINCT usage_date) AS active_days
FROM $project_costs
WHERE usage_date >= $as_of - 30
GROUP BY project_id, region
ORDER BY last_activity DESC, project_id, region
