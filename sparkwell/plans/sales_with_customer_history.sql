SELECT row_id, l.customer_id, day AS order_date, h.version AS customer_version, h.segment, h.region, h.city, h.state, sales, profit
FROM (SELECT *, CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) AS day FROM retail_lines) l
LEFT JOIN history h ON h.customer_id = l.customer_id AND h.effective_date <= day AND (h.end_date IS NULL OR day < h.end_date)
