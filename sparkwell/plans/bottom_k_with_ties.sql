WITH t AS (SELECT customer_id, sum(sales) AS total FROM retail_lines GROUP BY 1),
r AS (SELECT customer_id, total, dense_rank() OVER (ORDER BY total ASC) AS k FROM t)
SELECT customer_id, CAST(total AS DOUBLE) AS total_sales, CAST(k AS INTEGER) AS sales_rank FROM r WHERE k <= 3
