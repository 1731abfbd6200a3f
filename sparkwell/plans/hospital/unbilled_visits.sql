WITH latest AS (
  SELECT * FROM (SELECT *, max(extracted_at) OVER (PARTITION BY appointment_id) AS last FROM appointments)
  WHERE extracted_at = last)
SELECT appointment_id, max(patient_id) AS patient_id, max(doctor_id) AS doctor_id, max(department) AS department,
       max(visit_type) AS visit_type, max(appointment_date) AS appointment_date
FROM latest
WHERE appointment_id NOT IN (SELECT appointment_id FROM billing_claims WHERE appointment_id IS NOT NULL)
GROUP BY appointment_id HAVING max(status) = 'Completed'
