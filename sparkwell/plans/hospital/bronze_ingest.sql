WITH
pm AS (SELECT count(*) OVER (PARTITION BY concat_ws('||', *COLUMNS(*))) AS c
       FROM (SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), '') FROM patient_master)),
ap AS (SELECT count(*) OVER (PARTITION BY concat_ws('||', *COLUMNS(*))) AS c
       FROM (SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), '') FROM appointments)),
bc AS (SELECT count(*) OVER (PARTITION BY concat_ws('||', *COLUMNS(*))) AS c
       FROM (SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), '') FROM billing_claims)),
lr AS (SELECT count(*) OVER (PARTITION BY concat_ws('||', *COLUMNS(*))) AS c
       FROM (SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), '') FROM lab_results)),
md AS (SELECT count(*) OVER (PARTITION BY concat_ws('||', *COLUMNS(*))) AS c
       FROM (SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), '') FROM medications)),
t AS (
  SELECT 'patient_master' AS source_name, count(*) AS rows_read, count(*) FILTER (WHERE c > 1) AS duplicate_rows, 100 AS m FROM pm
  UNION ALL SELECT 'appointments', count(*), count(*) FILTER (WHERE c > 1), 200 FROM ap
  UNION ALL SELECT 'billing_claims', count(*), count(*) FILTER (WHERE c > 1), 200 FROM bc
  UNION ALL SELECT 'lab_results', count(*), count(*) FILTER (WHERE c > 1), 100 FROM lr
  UNION ALL SELECT 'medications', count(*), count(*) FILTER (WHERE c > 1), 100 FROM md)
SELECT source_name, rows_read, duplicate_rows, CASE WHEN rows_read >= m THEN 'SUCCESS' ELSE 'PARTIAL' END AS status
FROM t
