WITH latest AS (
  SELECT a.appointment_id, max(patient_id) AS patient_id, max(doctor_id) AS doctor_id, max(department) AS department,
         max(appointment_date) AS day, max(appointment_time) AS clock, max(duration_minutes) AS minutes
  FROM appointments a JOIN (SELECT appointment_id, max(extracted_at) AS last FROM appointments GROUP BY ALL) l
    ON a.appointment_id = l.appointment_id AND a.extracted_at = l.last
  GROUP BY a.appointment_id HAVING max(status) = 'Completed' AND max(appointment_date) IS NOT NULL),
booked AS (
  SELECT appointment_id, doctor_id, day, day + CAST(clock AS TIME) AS starts, day + CAST(clock AS TIME) + to_minutes(minutes) AS ends
  FROM latest WHERE doctor_id IS NOT NULL AND minutes > 0 AND regexp_full_match(clock, '([01][0-9]|2[0-3]):[0-5][0-9]'))
SELECT a.appointment_id AS first_appointment_id, b.appointment_id AS second_appointment_id, a.doctor_id,
       a.day AS appointment_date, date_diff('minute', b.starts, least(a.ends, b.ends)) AS overlap_minutes
FROM booked a JOIN booked b ON a.doctor_id = b.doctor_id AND b.starts < a.ends
  AND (a.starts < b.starts OR a.starts = b.starts AND a.appointment_id < b.appointment_id)
