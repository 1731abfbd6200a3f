WITH d AS (SELECT DISTINCT * FROM audit_log)
SELECT source_name, layer,
       CAST(row_number() OVER (PARTITION BY source_name, layer ORDER BY created_at, audit_id) AS INTEGER) AS version,
       audit_id, created_at, notebook_name AS operation, rows_written, status
FROM d
