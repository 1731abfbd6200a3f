WITH f AS (
  SELECT *,
    CASE WHEN result_value IS NULL THEN NULL
         WHEN regexp_matches(reference_range, '^(\d+(?:\.\d+)?)-(\d+(?:\.\d+)?)$') THEN
           CASE WHEN result_value < CAST(regexp_extract(reference_range, '^(\d+(?:\.\d+)?)-(\d+(?:\.\d+)?)$', 1) AS DOUBLE)
                  OR result_value > CAST(regexp_extract(reference_range, '^(\d+(?:\.\d+)?)-(\d+(?:\.\d+)?)$', 2) AS DOUBLE)
                THEN 'Y' ELSE 'N' END
         ELSE abnormal_flag END AS computed_abnormal_flag
  FROM lab_results),
g AS (
  SELECT *,
    CASE WHEN computed_abnormal_flag IS NULL THEN false
         WHEN abnormal_flag IS NULL THEN NULL
         ELSE computed_abnormal_flag <> abnormal_flag END AS flag_mismatch,
    concat_ws(',',
      CASE WHEN lab_id IS NULL OR lab_id = '' THEN 'lab_id' END,
      CASE WHEN patient_id IS NULL OR patient_id = '' THEN 'patient_id' END,
      CASE WHEN test_name IS NULL OR test_name = '' THEN 'test_name' END,
      CASE WHEN result_value IS NULL THEN 'result_value' END) AS reason,
    (CASE WHEN lab_id IS NULL OR lab_id = '' THEN 0 ELSE 1 END
     + CASE WHEN patient_id IS NULL OR patient_id = '' THEN 0 ELSE 1 END
     + CASE WHEN test_name IS NULL OR test_name = '' THEN 0 ELSE 1 END
     + CASE WHEN result_value IS NULL THEN 0 ELSE 1 END) / 4.0 AS score
  FROM f)
SELECT lab_id, patient_id, appointment_id, test_name, test_date, result_value, unit, reference_range, abnormal_flag,
       ordering_doctor, computed_abnormal_flag, flag_mismatch, reason AS _dq_failure_reason,
       CAST(score AS DOUBLE) AS _dq_score, reason = '' AS _dq_passed
FROM g
