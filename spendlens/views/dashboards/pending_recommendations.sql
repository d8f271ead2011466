-- Last week's advice that awaits a decision, the most pressing and most valuable first.
SELECT recommendation_id, project_id, recommendation_type, title, description, potential_savings, priority, status,
       created_at, CASE priority WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 ELSE 0 END AS priority_score
FROM $optimization_recommendations
WHERE status = 'pending' AND created_day >= $as_of - 7
ORDER BY priority_score DESC, potential_savings DESC, recommendation_id
