-- Rows and failed rows of each Silver table, as common table expressions
-- (pat, apt, bil, lab, med); used by the run summary and the quarantine split.
WITH
pt AS (SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), '') FROM patient_master),
pr AS (SELECT p.*, concat_ws('||', *COLUMNS(pt.*)) AS txt, row_number() OVER () AS pos
       FROM patient_master p POSITIONAL JOIN pt),
pd AS (SELECT * FROM pr QUALIFY row_number() OVER (PARTITION BY txt ORDER BY pos) = 1),
pat AS (SELECT count(*) AS n, count(*) FILTER (WHERE patient_id IS NULL OR patient_id = '' OR first_name IS NULL
          OR first_name = '' OR last_name IS NULL OR last_name = '' OR dob IS NULL OR insurance_provider IS NULL
          OR insurance_provider = '') AS failed FROM pd),
apt AS (SELECT count(*) AS n, count(*) FILTER (WHERE appointment_id IS NULL OR appointment_id = '' OR patient_id IS NULL
          OR patient_id = '' OR doctor_id IS NULL OR doctor_id = '' OR appointment_date IS NULL OR status IS NULL
          OR status = '' OR coalesce(visit_type = 'Inpatient' AND discharge_date < admit_date, false)) AS failed
        FROM appointments),
bil AS (SELECT count(*) AS n, count(*) FILTER (WHERE claim_id IS NULL OR claim_id = '' OR patient_id IS NULL
          OR patient_id = '' OR charge_amount IS NULL OR charge_amount <= 0 OR claim_status IS NULL
          OR claim_status = '') AS failed FROM billing_claims),
lab AS (SELECT count(*) AS n, count(*) FILTER (WHERE lab_id IS NULL OR lab_id = '' OR patient_id IS NULL
          OR patient_id = '' OR test_name IS NULL OR test_name = '' OR result_value IS NULL) AS failed FROM lab_results),
med AS (SELECT count(*) AS n, count(*) FILTER (WHERE NOT coalesce(quantity_dispensed > 0, false)) AS failed
        FROM medications)
