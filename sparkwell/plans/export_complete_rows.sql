SELECT * FROM shop_customers WHERE customer_id IS NOT NULL AND name IS NOT NULL AND email IS NOT NULL
