, f AS (SELECT customer_id, min(order_date) AS d FROM co WHERE status IN ('completed', 'shipped') GROUP BY 1)
SELECT strftime(d, '%Y-%m') AS cohort_month, count(*) AS customers_in_cohort FROM f GROUP BY 1
