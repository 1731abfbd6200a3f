SELECT order_id, product_id, count(*) AS copies FROM retail_lines GROUP BY 1, 2 HAVING count(*) > 1
