SELECT count(*) AS total_rows, count(row_id) AS non_null_row_ids,
       count(*) FILTER (WHERE customer_name IS NULL OR customer_name = '') AS missing_customer_names,
       count(*) FILTER (WHERE sales < 0) AS negative_sales,
       count(*) FILTER (WHERE quantity <= 0) AS non_positive_quantity
FROM retail_lines
