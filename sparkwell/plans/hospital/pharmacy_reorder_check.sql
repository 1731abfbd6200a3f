SELECT ndc_code, pharmacy_location, drug_name, dispense_date AS stock_date, inventory_on_hand, reorder_level,
       inventory_on_hand <= reorder_level AS needs_reorder
FROM medications
WHERE dispense_date IS NOT NULL AND inventory_on_hand IS NOT NULL AND reorder_level IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ndc_code, pharmacy_location ORDER BY dispense_date DESC, med_id DESC) = 1
