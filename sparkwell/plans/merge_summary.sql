WITH c AS (
  SELECT DISTINCT customer_id, customer_name,
         CASE WHEN segment IS NULL OR segment = '' THEN 'Consumer' ELSE segment END AS segment, country,
         CASE WHEN city IS NULL OR city = '' THEN 'Unknown' ELSE city END AS city, state,
         CASE WHEN postal_code IS NULL OR postal_code = '' THEN '00000' ELSE postal_code END AS postal_code,
         region, batch_no
  FROM customer_updates),
dups AS (SELECT batch_no, count(*) FILTER (WHERE n > 1) AS duplicate_keys
         FROM (SELECT batch_no, customer_id, count(*) AS n FROM c GROUP BY 1, 2) GROUP BY 1),
ok AS (SELECT * FROM c WHERE batch_no IN (SELECT batch_no FROM dups WHERE duplicate_keys = 0)),
p AS (SELECT *, lag(struct_pack(customer_name, segment, country, city, state, postal_code, region))
                  OVER (PARTITION BY customer_id ORDER BY batch_no) AS prev FROM ok),
per AS (SELECT batch_no,
               count(*) FILTER (WHERE prev IS NOT NULL) AS matched_keys,
               count(*) FILTER (WHERE prev IS NOT NULL AND (prev.customer_name IS DISTINCT FROM customer_name
                 OR prev.segment IS DISTINCT FROM segment OR prev.country IS DISTINCT FROM country
                 OR prev.city IS DISTINCT FROM city OR prev.state IS DISTINCT FROM state
                 OR prev.postal_code IS DISTINCT FROM postal_code OR prev.region IS DISTINCT FROM region)) AS changed_keys,
               count(*) FILTER (WHERE prev IS NULL) AS inserted_keys
        FROM p GROUP BY 1),
s AS (SELECT d.batch_no, coalesce(matched_keys, 0) AS matched_keys, coalesce(changed_keys, 0) AS changed_keys,
             coalesce(inserted_keys, 0) AS inserted_keys, d.duplicate_keys FROM dups d LEFT JOIN per USING (batch_no)),
r AS (SELECT *, coalesce(sum(inserted_keys) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                  AS rows_before FROM s)
SELECT CAST(batch_no AS INTEGER) AS batch_no, CAST(rows_before AS BIGINT) AS rows_before, matched_keys, changed_keys,
       inserted_keys, CAST(rows_before + inserted_keys AS BIGINT) AS rows_after, duplicate_keys
FROM r WHERE batch_no > 0
