WITH a AS (
  SELECT count(*) AS appts, count(*) FILTER (WHERE status = 'No-Show') AS no_shows,
         sum(CASE WHEN visit_type = 'Inpatient' AND admit_date IS NOT NULL AND discharge_date IS NOT NULL
                   AND discharge_date >= admit_date THEN date_diff('day', admit_date, discharge_date) END) AS stay_days,
         count(DISTINCT CASE WHEN visit_type = 'Inpatient' AND admit_date IS NOT NULL AND discharge_date IS NOT NULL
                   AND discharge_date >= admit_date THEN patient_id END) AS stay_patients,
         sum(patient_satisfaction_score) AS sat_sum, count(patient_satisfaction_score) AS sat_n,
         count(DISTINCT patient_id) + max(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END) AS patients
  FROM appointments),
bq AS (
  SELECT *, (claim_id IS NOT NULL AND claim_id <> '' AND patient_id IS NOT NULL AND patient_id <> ''
             AND charge_amount IS NOT NULL AND charge_amount > 0 AND claim_status IS NOT NULL AND claim_status <> '')
            AS passed FROM billing_claims),
b AS (
  SELECT count(*) AS bills,
         count(*) FILTER (WHERE passed AND (claim_amount = charge_amount OR claim_amount IS NULL OR charge_amount IS NULL))
           AS accurate,
         count(*) FILTER (WHERE claim_status = 'Approved') AS approved,
         coalesce(sum(charge_amount), 0) AS charges
  FROM bq),
m AS (
  SELECT sum(quantity_dispensed) FILTER (WHERE quantity_dispensed > 0) AS units,
         sum(inventory_on_hand) FILTER (WHERE quantity_dispensed > 0) AS inv_sum,
         count(inventory_on_hand) FILTER (WHERE quantity_dispensed > 0) AS inv_n,
         coalesce(sum(quantity_dispensed * unit_cost) FILTER (WHERE quantity_dispensed > 0), 0) AS drug_cost
  FROM medications),
d AS (
  SELECT patient_id, discharge_date,
         CASE WHEN patient_id IS NULL THEN NULL
              ELSE lag(discharge_date) OVER (PARTITION BY patient_id ORDER BY discharge_date, appointment_id) END AS prev
  FROM appointments WHERE visit_type = 'Inpatient' AND discharge_date IS NOT NULL),
r AS (SELECT count(*) AS discharges, count(*) FILTER (WHERE date_diff('day', prev, discharge_date) <= 30) AS readmits FROM d),
v AS (
  SELECT
    CASE WHEN appts > 0 THEN CAST((20000 * no_shows + appts) // (2 * appts) AS DOUBLE) / 100 END AS no_show,
    CASE WHEN stay_patients > 0 THEN CAST((200 * stay_days + stay_patients) // (2 * stay_patients) AS DOUBLE) / 100 END AS los,
    CASE WHEN sat_n > 0 THEN CAST((200 * sat_sum + sat_n) // (2 * sat_n) AS DOUBLE) / 100 END AS sat,
    CASE WHEN bills > 0 THEN CAST((20000 * accurate + bills) // (2 * bills) AS DOUBLE) / 100 END AS acc,
    CASE WHEN bills > 0 THEN CAST((20000 * approved + bills) // (2 * bills) AS DOUBLE) / 100 END AS appr,
    CASE WHEN inv_sum > 0 THEN CAST((200 * CAST(units AS HUGEINT) * inv_n + inv_sum) // (2 * inv_sum) AS DOUBLE) / 100 END
      AS turn,
    CASE WHEN patients > 0 THEN CAST((2 * CAST((charges + drug_cost) * 100 AS HUGEINT) + patients) // (2 * patients) AS DOUBLE) / 100 END
      AS cost,
    CASE WHEN discharges > 0 THEN CAST((20000 * readmits + discharges) // (2 * discharges) AS DOUBLE) / 100 END AS readmit
  FROM a, b, m, r)
SELECT * FROM (
  SELECT 'patient_no_show_rate' AS kpi_name, no_show AS kpi_value, '%' AS unit, '< 10%' AS target_threshold,
         CASE WHEN no_show IS NULL THEN 'AMBER' WHEN no_show < 10 THEN 'GREEN' WHEN no_show < 12.5 THEN 'AMBER' ELSE 'RED' END
         AS threshold_status FROM v
  UNION ALL SELECT 'average_length_of_stay', los, 'days', 'benchmark by dept',
         CASE WHEN los IS NULL THEN 'AMBER' ELSE 'GREEN' END FROM v
  UNION ALL SELECT 'hcahps_satisfaction_score', sat, '%', '> 85%',
         CASE WHEN sat IS NULL THEN 'AMBER' WHEN sat > 85 THEN 'GREEN' WHEN sat > 76.5 THEN 'AMBER' ELSE 'RED' END FROM v
  UNION ALL SELECT 'billing_accuracy_rate', acc, '%', '> 98%',
         CASE WHEN acc IS NULL THEN 'AMBER' WHEN acc > 98 THEN 'GREEN' WHEN acc > 88.2 THEN 'AMBER' ELSE 'RED' END FROM v
  UNION ALL SELECT 'insurance_claim_approval_rate', appr, '%', '> 95%',
         CASE WHEN appr IS NULL THEN 'AMBER' WHEN appr > 95 THEN 'GREEN' WHEN appr > 85.5 THEN 'AMBER' ELSE 'RED' END FROM v
  UNION ALL SELECT 'medication_inventory_turnover', turn, 'x/year', '4-6x per year',
         CASE WHEN turn BETWEEN 4 AND 6 THEN 'GREEN' ELSE 'AMBER' END FROM v
  UNION ALL SELECT 'operating_cost_per_patient', cost, '$', 'below dept budget', 'AMBER' FROM v
  UNION ALL SELECT 'patient_readmission_rate', readmit, '%', '< 15%',
         CASE WHEN readmit IS NULL THEN 'AMBER' WHEN readmit < 15 THEN 'GREEN' WHEN readmit < 18.75 THEN 'AMBER' ELSE 'RED' END
         FROM v)
