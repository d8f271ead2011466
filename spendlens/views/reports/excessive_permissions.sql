-- The users whose active grants cover more than ten projects or include an admin grant.
WITH holdings AS (
    SELECT user_id, project_id, count_if(permission_level = 'admin') AS admin_grants, max(granted_at) AS latest
    FROM $user_permissions
    WHERE is_active
    GROUP BY ALL
)
SELECT user_id, count(project_id) AS project_count, sum(admin_grants) AS admin_permissions,
       max(latest) AS last_permission_granted
FROM holdings
GROUP BY user_id
HAVING project_count > 10 OR admin_permissions > 0
