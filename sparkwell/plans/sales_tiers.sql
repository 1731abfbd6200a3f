SELECT CASE WHEN sales < 1000 THEN 'Budget' WHEN sales BETWEEN 1000 AND 3000 THEN 'Mid-Range' ELSE 'Premium' END AS tier,
       count(*) AS lines, CAST(sum(sales) AS DOUBLE) AS total_sales
FROM retail_lines GROUP BY 1
