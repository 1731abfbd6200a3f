WITH p AS (SELECT DISTINCT patient_id FROM patient_master WHERE patient_id IS NOT NULL),
a AS (SELECT patient_id, count(DISTINCT appointment_id) AS n, max(appointment_date) AS last_visit_date
      FROM appointments GROUP BY 1),
c AS (SELECT patient_id, count(*) AS n, sum(charge_amount) AS charges
      FROM (SELECT DISTINCT claim_id, patient_id, charge_amount FROM billing_claims) GROUP BY 1),
l AS (SELECT patient_id, count(DISTINCT lab_id) AS n FROM lab_results GROUP BY 1),
m AS (SELECT patient_id, count(DISTINCT med_id) AS n FROM medications GROUP BY 1)
SELECT p.patient_id, coalesce(a.n, 0) AS appointments, coalesce(c.n, 0) AS claims,
       CAST(coalesce(c.charges, 0) AS DECIMAL(22,2)) AS total_charges, coalesce(l.n, 0) AS labs,
       coalesce(m.n, 0) AS dispensings, a.last_visit_date
FROM p LEFT JOIN a USING (patient_id) LEFT JOIN c USING (patient_id) LEFT JOIN l USING (patient_id)
     LEFT JOIN m USING (patient_id)
