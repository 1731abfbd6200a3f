SELECT 'patient_master' AS source_name, n - failed AS passed_rows, failed AS quarantined_rows FROM pat
UNION ALL SELECT 'appointments', n - failed, failed FROM apt
UNION ALL SELECT 'billing_claims', n - failed, failed FROM bil
UNION ALL SELECT 'lab_results', n - failed, failed FROM lab
UNION ALL SELECT 'medications', n - failed, failed FROM med
