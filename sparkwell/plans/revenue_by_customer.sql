SELECT l.customer_id, cc.name, cc.segment, CAST(round(sum(l.revenue), 2) AS DOUBLE) AS total_revenue,
       count(DISTINCT l.order_id) AS order_count
FROM lines l JOIN cc USING (customer_id)
GROUP BY l.customer_id, cc.name, cc.segment
