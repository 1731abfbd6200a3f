WITH c AS (SELECT DISTINCT customer_id, customer_name, segment, country, city, state, postal_code, region FROM retail_lines),
o AS (SELECT DISTINCT order_id, CAST(try_strptime(order_date, '%-m/%-d/%Y') AS DATE) AS order_date,
             CAST(try_strptime(ship_date, '%-m/%-d/%Y') AS DATE) AS ship_date, ship_mode, customer_id FROM retail_lines),
p AS (SELECT DISTINCT product_id, category, sub_category, product_name FROM retail_lines)
SELECT 'customers' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS distinct_keys FROM c
UNION ALL SELECT 'orders', count(*), count(DISTINCT order_id) FROM o
UNION ALL SELECT 'products', count(*), count(DISTINCT product_id) FROM p
