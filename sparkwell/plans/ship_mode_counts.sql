SELECT ship_mode, count(*) AS lines FROM retail_lines GROUP BY 1
