SELECT DISTINCT audit_id, source_name, layer, status, error_message, created_at
FROM audit_log WHERE status <> 'SUCCESS'
