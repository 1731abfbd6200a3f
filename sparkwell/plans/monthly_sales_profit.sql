SELECT strftime(CAST(try_strptime(order_date, '%-m/%-d/%Y') AS DATE), '%Y-%m') AS month,
       CAST(round(sum(sales), 2) AS DOUBLE) AS total_sales, CAST(round(sum(profit), 2) AS DOUBLE) AS total_profit
FROM retail_lines GROUP BY 1
