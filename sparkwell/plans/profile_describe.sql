SELECT 'sales' AS column_name, count(sales) AS count, avg(CAST(sales AS DOUBLE)) AS mean,
       stddev_samp(CAST(sales AS DOUBLE)) AS stddev, CAST(min(sales) AS DOUBLE) AS min,
       quantile_cont(CAST(sales AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(sales AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(sales AS DOUBLE), 0.75) AS q75, CAST(max(sales) AS DOUBLE) AS max FROM retail_lines
UNION ALL
SELECT 'quantity', count(quantity), avg(CAST(quantity AS DOUBLE)), stddev_samp(CAST(quantity AS DOUBLE)),
       CAST(min(quantity) AS DOUBLE), quantile_cont(CAST(quantity AS DOUBLE), 0.25),
       quantile_cont(CAST(quantity AS DOUBLE), 0.5), quantile_cont(CAST(quantity AS DOUBLE), 0.75),
       CAST(max(quantity) AS DOUBLE) FROM retail_lines
UNION ALL
SELECT 'discount', count(discount), avg(CAST(discount AS DOUBLE)), stddev_samp(CAST(discount AS DOUBLE)),
       CAST(min(discount) AS DOUBLE), quantile_cont(CAST(discount AS DOUBLE), 0.25),
       quantile_cont(CAST(discount AS DOUBLE), 0.5), quantile_cont(CAST(discount AS DOUBLE), 0.75),
       CAST(max(discount) AS DOUBLE) FROM retail_lines
UNION ALL
SELECT 'profit', count(profit), avg(CAST(profit AS DOUBLE)), stddev_samp(CAST(profit AS DOUBLE)),
       CAST(min(profit) AS DOUBLE), quantile_cont(CAST(profit AS DOUBLE), 0.25),
       quantile_cont(CAST(profit AS DOUBLE), 0.5), quantile_cont(CAST(profit AS DOUBLE), 0.75),
       CAST(max(profit) AS DOUBLE) FROM retail_lines
