SELECT sub_category, CAST(round(sum(profit), 2) AS DOUBLE) AS total_profit
FROM retail_lines GROUP BY 1 ORDER BY sum(profit) DESC, sub_category LIMIT 5
