, ov AS (SELECT order_id, customer_id, order_date, sum(revenue) AS v FROM lines GROUP BY ALL)
SELECT customer_id, order_id, order_date, CAST(round(v, 2) AS DOUBLE) AS order_value,
       CAST(round(sum(v) OVER (PARTITION BY customer_id ORDER BY order_date, order_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS running_customer_spend
FROM ov
