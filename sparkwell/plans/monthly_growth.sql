, m AS (SELECT strftime(order_date, '%Y-%m') AS month, round(sum(revenue), 2) AS revenue FROM lines GROUP BY 1),
p AS (SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS prev FROM m),
q AS (SELECT *, CAST((revenue - prev) * 100 AS HUGEINT) AS n, CAST(prev * 100 AS HUGEINT) AS d FROM p)
SELECT month, CAST(revenue AS DOUBLE) AS revenue, CAST(prev AS DOUBLE) AS prev_month_revenue,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL
            ELSE sign(n) * sign(d) * CAST((20000 * abs(n) + abs(d)) // (2 * abs(d)) AS DOUBLE) / 100 END AS mom_growth_pct
FROM q
