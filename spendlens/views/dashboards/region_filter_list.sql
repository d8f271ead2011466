-- The regions that were active in the last 30 days with their numbers of projects, for dashboard filters.
SELECT region, count(DISTINCT project_id) AS project_count, max(usage_date) AS last_activity
FROM $project_costs
WHERE usage_date >= $as_of - 30
GROUP BY region
ORDER BY project_count DESC, region
