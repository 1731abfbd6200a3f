WITH d AS (SELECT DISTINCT * FROM audit_log WHERE layer = 'silver')
SELECT audit_id, source_name, batch_id, pipeline_start_time, rows_read, rows_rejected, dq_score_avg,
       CASE WHEN rows_read IS NULL OR rows_read = 0 OR rows_rejected IS NULL THEN NULL
            ELSE sign(rows_rejected) * CAST((20000 * abs(rows_rejected) + rows_read) // (2 * rows_read) AS DOUBLE) / 100
       END AS reject_pct
FROM d
