SELECT 'retail_lines' AS table_name, 21 AS columns, count(*) AS rows_read, count(*) AS rows_written,
       CAST(0 AS BIGINT) AS rows_skipped
FROM retail_lines
