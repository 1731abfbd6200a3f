, f AS (SELECT customer_id, min(order_date) AS d FROM co WHERE status IN ('completed', 'shipped') GROUP BY 1),
a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM co WHERE status IN ('completed', 'shipped')),
cells AS (
  SELECT strftime(f.d, '%Y-%m') AS cohort_month,
         CAST(12 * (year(a.m) - year(f.d)) + (month(a.m) - month(f.d)) AS INTEGER) AS month_number,
         count(*) AS active_customers
  FROM a JOIN f USING (customer_id) GROUP BY 1, 2),
sizes AS (SELECT cohort_month, active_customers AS cohort_size FROM cells WHERE month_number = 0)
SELECT cells.cohort_month, month_number, active_customers, cohort_size,
       CAST((2000 * active_customers + cohort_size) // (2 * cohort_size) AS DOUBLE) / 10 AS retention_pct
FROM cells JOIN sizes USING (cohort_month)
