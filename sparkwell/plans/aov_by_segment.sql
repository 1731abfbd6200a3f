, orders_v AS (SELECT order_id, customer_id, sum(revenue) AS v FROM lines GROUP BY order_id, customer_id)
SELECT cc.segment, count(*) AS num_orders,
       CAST((CAST(sum(v) * 200 AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_order_value
FROM orders_v JOIN cc USING (customer_id)
GROUP BY cc.segment
