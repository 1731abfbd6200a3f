WITH c AS (UNPIVOT (SELECT sum(CASE WHEN COLUMNS(*) IS NULL THEN 1 ELSE 0 END) FROM patient_master)
           ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count FROM c
UNION ALL
SELECT '*total*', CAST(sum(null_count) AS BIGINT) FROM c
