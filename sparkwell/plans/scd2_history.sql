-- The full SCD 2 history as a common table expression named history.
WITH history AS (
WITH c AS (
  SELECT DISTINCT customer_id, customer_name,
         CASE WHEN segment IS NULL OR segment = '' THEN 'Consumer' ELSE segment END AS segment, country,
         CASE WHEN city IS NULL OR city = '' THEN 'Unknown' ELSE city END AS city, state,
         CASE WHEN postal_code IS NULL OR postal_code = '' THEN '00000' ELSE postal_code END AS postal_code,
         region, batch_no, batch_date
  FROM customer_updates),
bad AS (SELECT batch_no FROM c GROUP BY batch_no, customer_id HAVING count(*) > 1),
ok AS (SELECT * FROM c WHERE batch_no NOT IN (SELECT batch_no FROM bad)),
p AS (SELECT *, lag(struct_pack(customer_name, segment, country, city, state, postal_code, region))
                  OVER (PARTITION BY customer_id ORDER BY batch_no) AS prev FROM ok),
v AS (SELECT * FROM p WHERE prev IS NULL
        OR prev.customer_name IS DISTINCT FROM customer_name OR prev.segment IS DISTINCT FROM segment
        OR prev.country IS DISTINCT FROM country OR prev.city IS DISTINCT FROM city
        OR prev.state IS DISTINCT FROM state OR prev.postal_code IS DISTINCT FROM postal_code
        OR prev.region IS DISTINCT FROM region)
SELECT customer_id, customer_name, segment, country, city, state, postal_code, region,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY batch_no) AS INTEGER) AS version,
       batch_date AS effective_date,
       lead(batch_date) OVER (PARTITION BY customer_id ORDER BY batch_no) AS end_date,
       lead(batch_date) OVER (PARTITION BY customer_id ORDER BY batch_no) IS NULL AS is_current
FROM v
)
