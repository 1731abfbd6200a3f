SELECT l.product_id, cp.product_name, cp.category, CAST(sum(l.quantity) AS BIGINT) AS total_quantity_sold,
       CAST(round(sum(l.revenue), 2) AS DOUBLE) AS total_revenue
FROM lines l JOIN cp USING (product_id)
GROUP BY l.product_id, cp.product_name, cp.category
ORDER BY total_quantity_sold DESC, l.product_id
LIMIT 10
