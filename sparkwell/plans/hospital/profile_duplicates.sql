SELECT table_name, total_rows, distinct_rows, total_rows - distinct_rows AS surplus_rows FROM (
SELECT 'patient_master' AS table_name, (SELECT count(*) FROM patient_master) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_master)) AS distinct_rows
UNION ALL SELECT 'appointments', (SELECT count(*) FROM appointments), (SELECT count(*) FROM (SELECT DISTINCT * FROM appointments))
UNION ALL SELECT 'billing_claims', (SELECT count(*) FROM billing_claims), (SELECT count(*) FROM (SELECT DISTINCT * FROM billing_claims))
UNION ALL SELECT 'lab_results', (SELECT count(*) FROM lab_results), (SELECT count(*) FROM (SELECT DISTINCT * FROM lab_results))
UNION ALL SELECT 'medications', (SELECT count(*) FROM medications), (SELECT count(*) FROM (SELECT DISTINCT * FROM medications))
UNION ALL SELECT 'audit_log', (SELECT count(*) FROM audit_log), (SELECT count(*) FROM (SELECT DISTINCT * FROM audit_log))
UNION ALL SELECT 'shop_customers', (SELECT count(*) FROM shop_customers), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers))
UNION ALL SELECT 'shop_products', (SELECT count(*) FROM shop_products), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products))
UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders))
UNION ALL SELECT 'shop_order_items', (SELECT count(*) FROM shop_order_items), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_order_items))
UNION ALL SELECT 'retail_lines', (SELECT count(*) FROM retail_lines), (SELECT count(*) FROM (SELECT DISTINCT * FROM retail_lines))
UNION ALL SELECT 'customer_updates', (SELECT count(*) FROM customer_updates), (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_updates))
)
