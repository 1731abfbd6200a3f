SELECT source_name, layer, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_written AS BIGINT) AS rows_written,
       CAST(rows_rejected AS BIGINT) AS rows_rejected, status FROM (
  SELECT 'patient_master' AS source_name, 'bronze' AS layer, (SELECT count(*) FROM patient_master) AS rows_read,
         (SELECT count(*) FROM patient_master) AS rows_written, 0 AS rows_rejected,
         CASE WHEN (SELECT count(*) FROM patient_master) >= 100 THEN 'SUCCESS' ELSE 'PARTIAL' END AS status
  UNION ALL SELECT 'appointments', 'bronze', (SELECT count(*) FROM appointments), (SELECT count(*) FROM appointments), 0,
         CASE WHEN (SELECT count(*) FROM appointments) >= 200 THEN 'SUCCESS' ELSE 'PARTIAL' END
  UNION ALL SELECT 'billing_claims', 'bronze', (SELECT count(*) FROM billing_claims), (SELECT count(*) FROM billing_claims), 0,
         CASE WHEN (SELECT count(*) FROM billing_claims) >= 200 THEN 'SUCCESS' ELSE 'PARTIAL' END
  UNION ALL SELECT 'lab_results', 'bronze', (SELECT count(*) FROM lab_results), (SELECT count(*) FROM lab_results), 0,
         CASE WHEN (SELECT count(*) FROM lab_results) >= 100 THEN 'SUCCESS' ELSE 'PARTIAL' END
  UNION ALL SELECT 'medications', 'bronze', (SELECT count(*) FROM medications), (SELECT count(*) FROM medications), 0,
         CASE WHEN (SELECT count(*) FROM medications) >= 100 THEN 'SUCCESS' ELSE 'PARTIAL' END
  UNION ALL SELECT 'patient_master', 'silver', (SELECT count(*) FROM patient_master), n, failed, 'SUCCESS' FROM pat
  UNION ALL SELECT 'appointments', 'silver', n, n, failed, 'SUCCESS' FROM apt
  UNION ALL SELECT 'billing_claims', 'silver', n, n, failed, 'SUCCESS' FROM bil
  UNION ALL SELECT 'lab_results', 'silver', n, n, failed, 'SUCCESS' FROM lab
  UNION ALL SELECT 'medications', 'silver', n, n, failed, 'SUCCESS' FROM med
  UNION ALL SELECT 'gold_kpis', 'gold', (SELECT n FROM apt) + (SELECT n FROM bil) + (SELECT n FROM med), 8, 0, 'SUCCESS')
