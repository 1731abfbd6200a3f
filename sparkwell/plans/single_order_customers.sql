SELECT customer_id FROM retail_lines GROUP BY 1 HAVING count(DISTINCT order_id) = 1
