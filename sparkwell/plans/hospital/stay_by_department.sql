WITH s AS (
  SELECT department, date_diff('day', admit_date, discharge_date) AS d FROM appointments
  WHERE visit_type = 'Inpatient' AND admit_date IS NOT NULL AND discharge_date IS NOT NULL
    AND discharge_date >= admit_date)
SELECT department,
       sign(sum(d)) * CAST((200 * abs(sum(d)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_length_of_stay_days
FROM s GROUP BY department
