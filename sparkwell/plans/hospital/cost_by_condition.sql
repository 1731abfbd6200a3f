WITH listed AS (
  SELECT DISTINCT patient_id, regexp_replace(unnest(string_split(chronic_conditions, ',')), '^\s+|\s+$', '', 'g') AS condition
  FROM patient_master),
named AS (SELECT * FROM listed WHERE condition NOT IN ('', 'None')),
has AS (
  SELECT * FROM named
  UNION ALL
  SELECT DISTINCT patient_id, 'None' FROM patient_master WHERE patient_id NOT IN (SELECT patient_id FROM named)),
claims AS (SELECT claim_id, any_value(patient_id) AS patient_id, any_value(charge_amount) AS charge
           FROM billing_claims GROUP BY claim_id)
SELECT condition, count(DISTINCT patient_id) AS patients, count(claim_id) AS claims,
       coalesce(sum(charge), 0) AS total_charges,
       CAST(coalesce(sum(charge), 0) AS DOUBLE) / count(DISTINCT patient_id) AS charges_per_patient
FROM has LEFT JOIN claims USING (patient_id) GROUP BY condition
