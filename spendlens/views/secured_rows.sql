-- The rows of the projects on which the reader holds an active grant, or all rows if the reader is an admin.
SELECT $columns
FROM $rows
LEFT JOIN (
    SELECT DISTINCT project_id AS granted_project
    FROM $user_permissions
    WHERE user_id = current_user() AND is_active AND project_id IS NOT NULL
) ON project_id <=> granted_project
WHERE granted_project IS NOT NULL OR (
    SELECT count(*) > 0
    FROM $user_permissions
    WHERE user_id = current_user() AND is_active AND permission_level = 'admin'
)
