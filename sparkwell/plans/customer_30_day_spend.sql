, ov AS (SELECT order_id, customer_id, order_date, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS order_value
         FROM ci JOIN co USING (order_id)
         WHERE quantity >= 1 AND status IN ('completed', 'shipped') GROUP BY ALL)
SELECT order_id, customer_id, order_date, order_value,
       (SELECT count(*) FROM ov p WHERE p.customer_id = o.customer_id AND p.order_date BETWEEN o.order_date - 29 AND o.order_date) AS orders_30d,
       sum(order_value) OVER (PARTITION BY customer_id ORDER BY order_date
                              RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS spend_30d,
       sum(order_value) OVER (PARTITION BY customer_id ORDER BY order_date) AS spend_to_date
FROM ov o
