SELECT country, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders, sum(revenue) AS revenue
FROM lines JOIN cc USING (customer_id)
WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY country
