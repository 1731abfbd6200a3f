WITH last AS (SELECT *, max(extracted_at) OVER (PARTITION BY appointment_id) AS latest FROM appointments
              WHERE appointment_id IS NOT NULL),
dept AS (SELECT appointment_id, max(department) AS appt_department FROM last WHERE extracted_at = latest GROUP BY 1),
q AS (
  SELECT b.*, d.appt_department,
    concat_ws(',',
      CASE WHEN claim_id IS NULL OR claim_id = '' THEN 'claim_id' END,
      CASE WHEN patient_id IS NULL OR patient_id = '' THEN 'patient_id' END,
      CASE WHEN charge_amount IS NULL THEN 'charge_amount' END,
      CASE WHEN claim_status IS NULL OR claim_status = '' THEN 'claim_status' END,
      CASE WHEN charge_amount IS NULL OR charge_amount <= 0 THEN 'invalid_charge_amount' END) AS reason,
    (CASE WHEN claim_id IS NULL OR claim_id = '' THEN 0 ELSE 1 END
     + CASE WHEN patient_id IS NULL OR patient_id = '' THEN 0 ELSE 1 END
     + CASE WHEN charge_amount IS NULL THEN 0 ELSE 1 END
     + CASE WHEN claim_status IS NULL OR claim_status = '' THEN 0 ELSE 1 END) AS present
  FROM billing_claims b LEFT JOIN dept d USING (appointment_id))
SELECT claim_id, patient_id, appointment_id, charge_code, charge_amount, insurance_provider, claim_status,
       claim_amount, payment_amount, billing_date, payment_date, department,
       reason = '' AND coalesce(claim_amount = charge_amount, true) AS is_billing_accurate,
       claim_status = 'Approved' AS is_claim_approved, appt_department,
       reason AS _dq_failure_reason, present / 4 AS _dq_score, reason = '' AS _dq_passed
FROM q
