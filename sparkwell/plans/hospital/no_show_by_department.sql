WITH g AS (SELECT department, count(*) AS total_appts, count(*) FILTER (WHERE status = 'No-Show') AS no_shows
           FROM appointments GROUP BY department)
SELECT department, total_appts, no_shows,
       CAST((20000 * no_shows + total_appts) // (2 * total_appts) AS DOUBLE) / 100 AS no_show_rate_pct
FROM g
