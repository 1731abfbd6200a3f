-- The cleaned shop star as DuckDB common table expressions: cc (customers),
-- cp (products), co (orders), ci (order items).  Stored order is the scan
-- order of each single-file table; as_of is 2025-01-01.
WITH
c_raw AS (SELECT *, row_number() OVER () AS pos FROM shop_customers),
c1 AS (SELECT * FROM c_raw QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY pos) = 1),
c2 AS (
  SELECT customer_id,
         CASE WHEN name IS NULL THEN NULL ELSE array_to_string(list_transform(
           regexp_extract_all(regexp_replace(name, '^\s+|\s+$', '', 'g'), '(\p{L}+|[^\p{L}]+)'),
           lambda x: upper(x[1]) || lower(x[2:])), '') END AS name,
         email, signup_date, segment, country, pos
  FROM c1 WHERE email IS NOT NULL),
c3 AS (SELECT * FROM c2 QUALIFY row_number() OVER (PARTITION BY email ORDER BY pos) = 1),
cc AS (
  SELECT customer_id, name, email, CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) AS signup_date,
         coalesce(segment, 'Regular') AS segment, country
  FROM c3
  WHERE regexp_matches(signup_date, '^\d{4}-\d{2}-\d{2}$')
    AND try_strptime(signup_date, '%Y-%m-%d') IS NOT NULL),
p_raw AS (SELECT *, row_number() OVER () AS pos FROM shop_products),
p1 AS (SELECT * FROM p_raw QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY pos) = 1),
cp AS (
  SELECT product_id, product_name,
         CASE WHEN category IS NULL THEN NULL ELSE array_to_string(list_transform(
           regexp_extract_all(regexp_replace(category, '^\s+|\s+$', '', 'g'), '(\p{L}+|[^\p{L}]+)'),
           lambda x: upper(x[1]) || lower(x[2:])), '') END AS category,
         TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DECIMAL(12,2)) AS price
  FROM p1
  WHERE TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DECIMAL(12,2)) > 0),
o_raw AS (SELECT *, row_number() OVER () AS pos FROM shop_orders),
o1 AS (SELECT * FROM o_raw QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pos) = 1),
co AS (
  SELECT order_id, customer_id, CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date, status
  FROM o1
  WHERE regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}$')
    AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL
    AND CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) <= DATE '2025-01-01'
    AND customer_id IN (SELECT customer_id FROM cc)),
i_raw AS (SELECT *, row_number() OVER () AS pos FROM shop_order_items),
i1 AS (SELECT * FROM i_raw QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY pos) = 1),
ci AS (
  SELECT order_item_id, order_id, product_id, CAST(trunc(quantity) AS INTEGER) AS quantity, unit_price
  FROM i1
  WHERE quantity > 0 AND NOT isnan(quantity) AND unit_price > 0
    AND order_id IN (SELECT order_id FROM co)
    AND product_id IN (SELECT product_id FROM cp)),
lines AS (
  SELECT ci.*, co.customer_id, co.order_date, ci.quantity * ci.unit_price AS revenue
  FROM ci JOIN co USING (order_id)
  WHERE co.status IN ('completed', 'shipped'))
