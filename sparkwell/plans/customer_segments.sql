, per AS (SELECT customer_id, count(DISTINCT order_id) AS frequency, round(sum(revenue), 2) AS monetary
          FROM lines GROUP BY 1)
SELECT customer_id, frequency, CAST(monetary AS DOUBLE) AS monetary,
       CASE WHEN frequency = 1 THEN 'one-time' WHEN frequency <= 4 THEN 'occasional' ELSE 'loyal' END AS frequency_tier,
       CASE WHEN monetary < 100 THEN 'low' WHEN monetary < 500 THEN 'medium' ELSE 'high' END AS spend_tier
FROM per
