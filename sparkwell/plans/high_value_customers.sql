SELECT customer_id, CAST(sum(sales) AS DOUBLE) AS total_sales, count(DISTINCT order_id) AS order_count
FROM retail_lines GROUP BY 1 HAVING sum(sales) > 5000
