-- Every grant with its current status, newest first. An unknown flag counts as revoked.
SELECT user_id, project_id, permission_level, granted_at, granted_by, is_active,
       IF(is_active, 'ACTIVE', 'REVOKED') AS status
FROM $user_permissions
ORDER BY granted_at DESC, user_id, project_id
