SELECT DISTINCT customer_id, customer_name,
       CASE WHEN segment IS NULL OR segment = '' THEN 'Consumer' ELSE segment END AS segment, country,
       CASE WHEN city IS NULL OR city = '' THEN 'Unknown' ELSE city END AS city, state,
       CASE WHEN postal_code IS NULL OR postal_code = '' THEN '00000' ELSE postal_code END AS postal_code, region
FROM customer_updates WHERE batch_no = 0
