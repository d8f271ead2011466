-- The audit log without the details that identify a person's mailbox, machine or browser.
SELECT audit_id,
       IF(contains(user_id, '@'), substring_index(user_id, '@', 1) || '@***', user_id) AS masked_user_id,
       action, resource_type, resource_id,
       IF(contains(ip_address, '.'), substring_index(ip_address, '.', 2) || '.***.***', NULL) AS masked_ip_address,
       substring_index(user_agent, ' ', 1) || ' ***' AS masked_user_agent,
       accessed_at
FROM $audit_logs
