, sold AS (
  SELECT product_id, sum(quantity) AS units, max(order_date) AS last_sold FROM lines WHERE quantity >= 1 GROUP BY product_id)
SELECT product_id, product_name, category, CAST(coalesce(units, 0) AS BIGINT) AS units_sold, last_sold,
       CAST(DATE '2025-01-01' - last_sold AS INTEGER) AS days_since_sale
FROM cp LEFT JOIN sold USING (product_id)
