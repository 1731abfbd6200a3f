SELECT strftime(order_date, '%Y-%m') AS month, CAST(round(sum(revenue), 2) AS DOUBLE) AS total_revenue,
       count(DISTINCT order_id) AS order_count
FROM lines
GROUP BY 1
