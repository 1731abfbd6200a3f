SELECT row_id, order_id, CAST(try_strptime(order_date, '%-m/%-d/%Y') AS DATE) AS order_date, sales
FROM retail_lines
WHERE CAST(try_strptime(order_date, '%-m/%-d/%Y') AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
