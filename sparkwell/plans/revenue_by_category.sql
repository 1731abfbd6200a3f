SELECT cp.category, CAST(round(sum(l.revenue), 2) AS DOUBLE) AS total_revenue,
       CAST(sum(l.quantity) AS BIGINT) AS units_sold
FROM lines l JOIN cp USING (product_id)
GROUP BY cp.category
