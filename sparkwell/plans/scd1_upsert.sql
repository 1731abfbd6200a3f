WITH c AS (
  SELECT DISTINCT customer_id, customer_name,
         CASE WHEN segment IS NULL OR segment = '' THEN 'Consumer' ELSE segment END AS segment, country,
         CASE WHEN city IS NULL OR city = '' THEN 'Unknown' ELSE city END AS city, state,
         CASE WHEN postal_code IS NULL OR postal_code = '' THEN '00000' ELSE postal_code END AS postal_code,
         region, batch_no
  FROM customer_updates),
bad AS (SELECT batch_no FROM c GROUP BY batch_no, customer_id HAVING count(*) > 1),
ok AS (SELECT * FROM c WHERE batch_no NOT IN (SELECT batch_no FROM bad))
SELECT customer_id, customer_name, segment, country, city, state, postal_code, region
FROM ok QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_no DESC) = 1
