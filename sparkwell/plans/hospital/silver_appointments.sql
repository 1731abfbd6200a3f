WITH q AS (
  SELECT *,
    coalesce(visit_type = 'Inpatient' AND admit_date IS NOT NULL AND discharge_date IS NOT NULL
             AND discharge_date < admit_date, false) AS bad,
    (CASE WHEN appointment_id IS NULL OR appointment_id = '' THEN 0 ELSE 1 END
     + CASE WHEN patient_id IS NULL OR patient_id = '' THEN 0 ELSE 1 END
     + CASE WHEN doctor_id IS NULL OR doctor_id = '' THEN 0 ELSE 1 END
     + CASE WHEN appointment_date IS NULL THEN 0 ELSE 1 END
     + CASE WHEN status IS NULL OR status = '' THEN 0 ELSE 1 END) AS present
  FROM appointments),
r AS (
  SELECT *, concat_ws(',',
      CASE WHEN appointment_id IS NULL OR appointment_id = '' THEN 'appointment_id' END,
      CASE WHEN patient_id IS NULL OR patient_id = '' THEN 'patient_id' END,
      CASE WHEN doctor_id IS NULL OR doctor_id = '' THEN 'doctor_id' END,
      CASE WHEN appointment_date IS NULL THEN 'appointment_date' END,
      CASE WHEN status IS NULL OR status = '' THEN 'status' END,
      CASE WHEN bad THEN 'discharge_before_admit' END) AS reason
  FROM q)
SELECT appointment_id, patient_id, doctor_id, doctor_name, department, appointment_date, appointment_time,
       duration_minutes, status, visit_type, patient_satisfaction_score, admit_date, discharge_date, extracted_at,
       status = 'No-Show' AS is_no_show,
       coalesce(patient_id IN (SELECT patient_id FROM patient_master WHERE patient_id IS NOT NULL), false)
         AS _patient_on_file,
       CASE WHEN visit_type = 'Inpatient' AND admit_date IS NOT NULL AND discharge_date IS NOT NULL AND NOT bad
            THEN CAST(date_diff('day', admit_date, discharge_date) AS INTEGER) END AS length_of_stay_days,
       reason AS _dq_failure_reason,
       CAST(present * 200 - CASE WHEN bad THEN 100 ELSE 0 END AS DOUBLE) / 1000 AS _dq_score,
       reason = '' AS _dq_passed
FROM r
