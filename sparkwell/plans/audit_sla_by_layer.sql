WITH d AS (SELECT DISTINCT * FROM audit_log)
SELECT layer,
       CAST((2 * 10 * sum(pipeline_duration_secs) + count(pipeline_duration_secs)) // (2 * count(pipeline_duration_secs)) AS DOUBLE) / 10
         AS avg_duration_secs,
       count(*) FILTER (WHERE sla_met) AS runs_met_sla, count(*) AS total_runs
FROM d GROUP BY layer
