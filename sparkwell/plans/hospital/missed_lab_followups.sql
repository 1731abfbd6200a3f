WITH latest AS (
  SELECT a.appointment_id, max(patient_id) AS patient_id, max(doctor_id) AS doctor_id, max(department) AS department,
         max(appointment_date) AS day, max(appointment_time) AS clock, max(duration_minutes) AS minutes
  FROM appointments a JOIN (SELECT appointment_id, max(extracted_at) AS last FROM appointments GROUP BY ALL) l
    ON a.appointment_id = l.appointment_id AND a.extracted_at = l.last
  GROUP BY a.appointment_id HAVING max(status) = 'Completed' AND max(appointment_date) IS NOT NULL),
labs AS (
  SELECT DISTINCT lab_id, patient_id, test_name, test_date, result_value,
    CASE WHEN result_value IS NULL THEN NULL
         WHEN regexp_matches(reference_range, '^(\d+(?:\.\d+)?)-(\d+(?:\.\d+)?)$') THEN
           CASE WHEN result_value < CAST(regexp_extract(reference_range, '^(\d+(?:\.\d+)?)-(\d+(?:\.\d+)?)$', 1) AS DOUBLE)
                  OR result_value > CAST(regexp_extract(reference_range, '^(\d+(?:\.\d+)?)-(\d+(?:\.\d+)?)$', 2) AS DOUBLE)
                THEN 'Y' ELSE 'N' END
         ELSE abnormal_flag END AS flag
  FROM lab_results)
SELECT lab_id, l.patient_id, test_name, test_date, any_value(result_value) AS result_value, min(v.day) AS next_visit_date
FROM labs l LEFT JOIN latest v ON v.patient_id = l.patient_id AND v.day > l.test_date
WHERE flag = 'Y' AND l.patient_id IS NOT NULL AND test_date <= DATE '2024-12-02'
GROUP BY lab_id, l.patient_id, test_name, test_date
HAVING min(v.day) IS NULL OR min(v.day) > test_date + 30
