WITH d AS (SELECT customer_id, row_id, CAST(try_strptime(order_date, '%-m/%-d/%Y') AS DATE) AS order_date, order_id
           FROM retail_lines)
SELECT customer_id, row_id, order_date, order_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY order_date NULLS FIRST, order_id, row_id) AS INTEGER)
         AS line_number
FROM d
