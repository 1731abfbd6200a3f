SELECT category,
       avg(CASE WHEN quantity <> 0 THEN CAST(sales AS DOUBLE) / quantity END) AS avg_unit_price,
       min(CASE WHEN quantity <> 0 THEN CAST(sales AS DOUBLE) / quantity END) AS min_unit_price,
       max(CASE WHEN quantity <> 0 THEN CAST(sales AS DOUBLE) / quantity END) AS max_unit_price
FROM retail_lines GROUP BY 1
