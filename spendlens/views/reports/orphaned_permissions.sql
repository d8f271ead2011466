-- Active grants on projects that have never had a cost row.
WITH costed AS (
    SELECT DISTINCT project_id AS costed_project FROM $project_costs WHERE project_id IS NOT NULL
)
SELECT user_id, project_id, permission_level, granted_at
FROM $user_permissions
ANTI JOIN costed ON project_id <=> costed_project
WHERE is_active
