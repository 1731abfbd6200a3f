WITH c AS (
  SELECT DISTINCT customer_id, customer_name,
         CASE WHEN segment IS NULL OR segment = '' THEN 'Consumer' ELSE segment END AS segment, country,
         CASE WHEN city IS NULL OR city = '' THEN 'Unknown' ELSE city END AS city, state,
         CASE WHEN postal_code IS NULL OR postal_code = '' THEN '00000' ELSE postal_code END AS postal_code,
         region, batch_no
  FROM customer_updates),
dups AS (SELECT batch_no, count(*) FILTER (WHERE n > 1) AS d
         FROM (SELECT batch_no, customer_id, count(*) AS n FROM c GROUP BY 1, 2) GROUP BY 1),
firsts AS (SELECT customer_id, min(batch_no) AS b FROM c WHERE batch_no IN (SELECT batch_no FROM dups WHERE d = 0)
           GROUP BY 1)
SELECT CAST(batch_no AS INTEGER) AS batch_no, d = 0 AS applied,
       CASE WHEN d > 0 THEN CAST(d AS VARCHAR) || ' keys on two different rows' END AS reason,
       (SELECT count(*) FROM firsts f WHERE f.b <= dups.batch_no) AS rows_after
FROM dups
