SELECT DISTINCT audit_id, source_name, layer, batch_id, status, rows_read, rows_written, rows_rejected,
       pipeline_duration_secs, dq_score_avg, sla_met
FROM audit_log
