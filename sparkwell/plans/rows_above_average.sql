SELECT row_id, order_id, sales FROM retail_lines
WHERE sales * (SELECT count(sales) FROM retail_lines) > (SELECT sum(sales) FROM retail_lines)
