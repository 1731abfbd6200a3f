SELECT category, row_id, sales FROM retail_lines r
WHERE sales = (SELECT max(sales) FROM retail_lines m WHERE m.category IS NOT DISTINCT FROM r.category)
