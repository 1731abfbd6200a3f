WITH t AS (
  SELECT 'patient_master' AS source_name, column_name, null_count, (SELECT count(*) FROM patient_master) AS total_rows
  FROM (UNPIVOT (SELECT sum(CASE WHEN COLUMNS(*) IS NULL THEN 1 ELSE 0 END) FROM patient_master)
        ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL
  SELECT 'appointments', column_name, null_count, (SELECT count(*) FROM appointments)
  FROM (UNPIVOT (SELECT sum(CASE WHEN COLUMNS(*) IS NULL THEN 1 ELSE 0 END) FROM appointments)
        ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL
  SELECT 'billing_claims', column_name, null_count, (SELECT count(*) FROM billing_claims)
  FROM (UNPIVOT (SELECT sum(CASE WHEN COLUMNS(*) IS NULL THEN 1 ELSE 0 END) FROM billing_claims)
        ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL
  SELECT 'lab_results', column_name, null_count, (SELECT count(*) FROM lab_results)
  FROM (UNPIVOT (SELECT sum(CASE WHEN COLUMNS(*) IS NULL THEN 1 ELSE 0 END) FROM lab_results)
        ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL
  SELECT 'medications', column_name, null_count, (SELECT count(*) FROM medications)
  FROM (UNPIVOT (SELECT sum(CASE WHEN COLUMNS(*) IS NULL THEN 1 ELSE 0 END) FROM medications)
        ON COLUMNS(*) INTO NAME column_name VALUE null_count))
SELECT source_name, column_name, CAST(null_count AS BIGINT) AS null_count, total_rows,
       CAST(null_count AS DOUBLE) / total_rows AS null_pct, CAST(null_count AS DOUBLE) / total_rows > 0.05 AS over_limit
FROM t
