, m AS (SELECT strftime(order_date, '%Y-%m') AS month, round(sum(revenue), 2) AS revenue FROM lines GROUP BY 1)
SELECT month, CAST(revenue AS DOUBLE) AS revenue,
       CAST(sum(revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_total,
       CAST((CAST(sum(revenue) OVER w * 200 AS HUGEINT) + count(revenue) OVER w) // (2 * count(revenue) OVER w) AS DOUBLE) / 100
         AS moving_avg_3mo
FROM m
WINDOW w AS (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
