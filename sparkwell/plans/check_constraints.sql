WITH
c AS (SELECT * FROM shop_customers), p AS (SELECT * FROM shop_products),
o AS (SELECT * FROM shop_orders), i AS (SELECT * FROM shop_order_items),
pk_c AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) AS n FROM c GROUP BY customer_id HAVING count(*) > 1)),
pk_p AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) AS n FROM p GROUP BY product_id HAVING count(*) > 1)),
pk_o AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) AS n FROM o GROUP BY order_id HAVING count(*) > 1)),
pk_i AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) AS n FROM i GROUP BY order_item_id HAVING count(*) > 1)),
ue AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) AS n FROM c WHERE email IS NOT NULL GROUP BY email
                                              HAVING count(DISTINCT customer_id) > 1))
SELECT table_name, rule_name, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'shop_customers' AS table_name, 'pk' AS rule_name, (SELECT v FROM pk_c) AS violations
  UNION ALL SELECT 'shop_customers', 'not_null_name', (SELECT count(*) FROM c WHERE name IS NULL)
  UNION ALL SELECT 'shop_customers', 'not_null_email', (SELECT count(*) FROM c WHERE email IS NULL)
  UNION ALL SELECT 'shop_customers', 'not_null_signup_date', (SELECT count(*) FROM c WHERE signup_date IS NULL)
  UNION ALL SELECT 'shop_customers', 'not_null_segment', (SELECT count(*) FROM c WHERE segment IS NULL)
  UNION ALL SELECT 'shop_customers', 'unique_email', (SELECT v FROM ue)
  UNION ALL SELECT 'shop_products', 'pk', (SELECT v FROM pk_p)
  UNION ALL SELECT 'shop_orders', 'pk', (SELECT v FROM pk_o)
  UNION ALL SELECT 'shop_orders', 'not_null_customer_id', (SELECT count(*) FROM o WHERE customer_id IS NULL)
  UNION ALL SELECT 'shop_orders', 'fk_customer', (SELECT count(*) FROM o WHERE customer_id IS NOT NULL
                   AND customer_id NOT IN (SELECT customer_id FROM c WHERE customer_id IS NOT NULL))
  UNION ALL SELECT 'shop_order_items', 'pk', (SELECT v FROM pk_i)
  UNION ALL SELECT 'shop_order_items', 'not_null_quantity', (SELECT count(*) FROM i WHERE quantity IS NULL)
  UNION ALL SELECT 'shop_order_items', 'not_null_unit_price', (SELECT count(*) FROM i WHERE unit_price IS NULL)
  UNION ALL SELECT 'shop_order_items', 'check_quantity_positive', (SELECT count(*) FROM i WHERE quantity <= 0)
  UNION ALL SELECT 'shop_order_items', 'check_unit_price_positive', (SELECT count(*) FROM i WHERE unit_price <= 0)
  UNION ALL SELECT 'shop_order_items', 'fk_order', (SELECT count(*) FROM i WHERE order_id IS NOT NULL
                   AND order_id NOT IN (SELECT order_id FROM o WHERE order_id IS NOT NULL))
  UNION ALL SELECT 'shop_order_items', 'fk_product', (SELECT count(*) FROM i WHERE product_id IS NOT NULL
                   AND product_id NOT IN (SELECT product_id FROM p WHERE product_id IS NOT NULL)))
