WITH active AS (
  SELECT customer_id, order_date AS day FROM shop_orders UNION ALL SELECT customer_id, signup_date FROM shop_customers),
kept AS (
  SELECT DISTINCT customer_id FROM active
  WHERE regexp_matches(day, '^\d{4}-\d{2}-\d{2}$') AND customer_id IS NOT NULL
    AND CAST(try_strptime(day, '%Y-%m-%d') AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-01-01')
SELECT c.customer_id, CASE WHEN k.customer_id IS NOT NULL THEN name END AS name,
       CASE WHEN k.customer_id IS NOT NULL THEN email END AS email, signup_date, segment, country,
       k.customer_id IS NULL AS erased
FROM shop_customers c LEFT JOIN kept k USING (customer_id)
