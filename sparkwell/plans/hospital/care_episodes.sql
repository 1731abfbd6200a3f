WITH latest AS (
  SELECT a.appointment_id, max(patient_id) AS patient_id, max(doctor_id) AS doctor_id, max(department) AS department,
         max(appointment_date) AS day, max(appointment_time) AS clock, max(duration_minutes) AS minutes
  FROM appointments a JOIN (SELECT appointment_id, max(extracted_at) AS last FROM appointments GROUP BY ALL) l
    ON a.appointment_id = l.appointment_id AND a.extracted_at = l.last
  GROUP BY a.appointment_id HAVING max(status) = 'Completed' AND max(appointment_date) IS NOT NULL),
claims AS (SELECT DISTINCT claim_id, appointment_id, charge_amount FROM billing_claims),
charges AS (SELECT appointment_id, sum(charge_amount) AS charges FROM claims GROUP BY ALL),
gaps AS (
  SELECT *, day - lag(day) OVER (PARTITION BY patient_id ORDER BY day, appointment_id) AS gap
  FROM latest LEFT JOIN charges USING (appointment_id) WHERE patient_id IS NOT NULL),
numbered AS (
  SELECT *, sum(CASE WHEN gap <= 30 THEN 0 ELSE 1 END) OVER (
    PARTITION BY patient_id ORDER BY day, appointment_id ROWS UNBOUNDED PRECEDING) AS episode_no
  FROM gaps)
SELECT patient_id, episode_no, min(day) AS first_visit, max(day) AS last_visit, count(*) AS visits,
       count(DISTINCT department) AS departments, coalesce(sum(charges), 0) AS total_charges
FROM numbered GROUP BY patient_id, episode_no
