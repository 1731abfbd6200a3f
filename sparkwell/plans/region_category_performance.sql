SELECT region, category,
       CAST(round(sum(sales), 2) AS DOUBLE) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sign(sum(sales)) * ((CAST(abs(sum(sales)) * 10000 AS HUGEINT) * 2 + 100 * count(sales)) // (200 * count(sales))) AS DOUBLE) / 100
         AS avg_line_sales,
       CAST(round(sum(profit), 2) AS DOUBLE) AS total_profit,
       CAST((CAST(sum(discount) * 20000 AS HUGEINT) + count(discount)) // (2 * count(discount)) AS DOUBLE) / 100
         AS avg_discount_pct
FROM retail_lines GROUP BY 1, 2
