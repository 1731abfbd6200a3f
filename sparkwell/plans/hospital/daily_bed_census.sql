WITH latest AS (
  SELECT * FROM (SELECT *, max(extracted_at) OVER (PARTITION BY appointment_id) AS last FROM appointments)
  WHERE extracted_at = last),
stay AS (
  SELECT appointment_id, max(department) AS department, max(visit_type) AS visit_type, max(status) AS status,
         max(admit_date) AS admit_date, max(discharge_date) AS discharge_date
  FROM latest GROUP BY appointment_id),
night AS (
  SELECT department, unnest(generate_series(admit_date, discharge_date - 1, INTERVAL 1 DAY)) AS night
  FROM stay WHERE visit_type = 'Inpatient' AND status = 'Completed' AND admit_date < discharge_date)
SELECT department, CAST(night AS DATE) AS census_date, count(*) AS beds_in_use FROM night GROUP BY ALL
