SELECT customer_id, max(customer_name) AS customer_name, CAST(round(sum(sales), 2) AS DOUBLE) AS total_sales,
       CAST(round(sum(profit), 2) AS DOUBLE) AS total_profit
FROM retail_lines GROUP BY 1 ORDER BY sum(sales) DESC, customer_id LIMIT 5
