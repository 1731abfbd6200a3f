WITH t AS (SELECT customer_id, max(customer_name) AS customer_name, sum(sales) AS total FROM retail_lines GROUP BY 1)
SELECT customer_id, customer_name, CAST(round(total, 2) AS DOUBLE) AS total_sales,
       CAST(rank() OVER (ORDER BY total DESC) AS INTEGER) AS sales_rank
FROM t
