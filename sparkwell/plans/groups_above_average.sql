WITH t AS (SELECT product_id, sum(sales) AS total FROM retail_lines GROUP BY 1)
SELECT product_id, CAST(total AS DOUBLE) AS total_sales FROM t
WHERE total * (SELECT count(*) FROM t) > (SELECT sum(total) FROM t)
