, ltv AS (SELECT customer_id, round(sum(revenue), 2) AS lifetime_value FROM lines GROUP BY customer_id),
top AS (SELECT * FROM ltv ORDER BY lifetime_value DESC, customer_id LIMIT 20)
SELECT top.customer_id, cc.name, cc.segment, CAST(top.lifetime_value AS DOUBLE) AS lifetime_value,
       CAST(rank() OVER (ORDER BY top.lifetime_value DESC) AS INTEGER) AS ltv_rank,
       CAST(dense_rank() OVER (ORDER BY top.lifetime_value DESC) AS INTEGER) AS ltv_dense_rank
FROM top JOIN cc USING (customer_id)
