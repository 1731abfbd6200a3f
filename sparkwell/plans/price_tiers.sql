WITH p AS (SELECT DISTINCT product_id, TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DECIMAL(12,2)) AS price
           FROM (SELECT DISTINCT * FROM shop_products))
SELECT product_id, price,
       CASE WHEN price < 50 THEN 'Budget' WHEN price BETWEEN 50 AND 300 THEN 'Mid-Range' ELSE 'Premium' END AS tier
FROM p
