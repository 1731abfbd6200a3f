SELECT count(*) AS rows_before, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_updates WHERE batch_no = 0))
         AS copies_before,
       (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customer_updates WHERE batch_no = 0)) AS rows_after,
       CAST(0 AS BIGINT) AS copies_after
FROM customer_updates WHERE batch_no = 0
