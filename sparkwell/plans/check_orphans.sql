SELECT 'shop_orders' AS child_table, 'shop_customers' AS parent_table, count(*) AS orphan_rows,
       count(DISTINCT customer_id) + coalesce(max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END), 0) AS orphan_keys
FROM shop_orders o
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'shop_order_items', 'shop_orders', count(*),
       count(DISTINCT order_id) + coalesce(max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END), 0)
FROM shop_order_items
WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'shop_order_items', 'shop_products', count(*),
       count(DISTINCT product_id) + coalesce(max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END), 0)
FROM shop_order_items
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
