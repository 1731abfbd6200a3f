WITH v AS (SELECT * FROM appointments QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY extracted_at DESC) = 1),
d AS (SELECT patient_id, appointment_id, discharge_date FROM v
      WHERE visit_type = 'Inpatient' AND discharge_date IS NOT NULL AND patient_id IS NOT NULL),
p AS (SELECT *, lag(discharge_date) OVER (PARTITION BY patient_id ORDER BY discharge_date, appointment_id) AS prev
      FROM d)
SELECT patient_id, appointment_id, discharge_date, prev AS prev_discharge_date,
       CAST(date_diff('day', prev, discharge_date) AS INTEGER) AS days_since_prev
FROM p WHERE prev IS NOT NULL AND date_diff('day', prev, discharge_date) <= 30
