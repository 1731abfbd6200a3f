SELECT med_id, patient_id, drug_name, ndc_code, quantity_dispensed, unit_cost, dispense_date, inventory_on_hand,
       reorder_level, pharmacy_location,
       coalesce(quantity_dispensed > 0, false) AS valid_quantity,
       CAST(CASE WHEN quantity_dispensed > 0 THEN quantity_dispensed ELSE 0 END AS INTEGER) AS quantity_dispensed_clean,
       CAST(CASE WHEN quantity_dispensed > 0 THEN quantity_dispensed ELSE 0 END * unit_cost AS DECIMAL(23,2)) AS total_cost,
       CASE WHEN quantity_dispensed > 0 THEN '' ELSE 'invalid_quantity_dispensed' END AS _dq_failure_reason,
       CASE WHEN quantity_dispensed > 0 THEN 1.0 ELSE 0.0 END::DOUBLE AS _dq_score,
       coalesce(quantity_dispensed > 0, false) AS _dq_passed
FROM medications
