, anchor AS (SELECT max(order_date) AS a FROM co),
per AS (SELECT customer_id, count(*) AS order_count, max(order_date) AS last_order_date
        FROM co WHERE status IN ('completed', 'shipped') GROUP BY 1)
SELECT customer_id, order_count, last_order_date,
       CASE WHEN order_count > 1 THEN 'repeat'
            WHEN date_diff('day', last_order_date, (SELECT a FROM anchor)) > 90 THEN 'churned'
            ELSE 'one_time_recent' END AS customer_status
FROM per
