WITH d AS (SELECT DISTINCT * FROM audit_log)
SELECT audit_id, source_name, layer,
       CAST(CAST(pipeline_start_time AS DATE) AS TIMESTAMP) + INTERVAL 6 HOUR AS cutoff_at,
       coalesce(pipeline_end_time <= CAST(CAST(pipeline_start_time AS DATE) AS TIMESTAMP) + INTERVAL 6 HOUR, false)
         AS met_cutoff
FROM d
