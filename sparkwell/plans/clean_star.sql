SELECT 'shop_customers' AS table_name, (SELECT count(*) FROM shop_customers) AS rows_before, (SELECT count(*) FROM cc) AS rows_after
UNION ALL SELECT 'shop_products', (SELECT count(*) FROM shop_products), (SELECT count(*) FROM cp)
UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM co)
UNION ALL SELECT 'shop_order_items', (SELECT count(*) FROM shop_order_items), (SELECT count(*) FROM ci)
