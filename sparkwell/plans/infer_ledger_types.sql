WITH fields AS (
  UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM retail_lines) ON COLUMNS(*) INTO NAME column_name VALUE field),
judged AS (
  SELECT column_name, field, regexp_matches(field, '^-?(0|[1-9][0-9]{0,17})$') AS whole,
         regexp_matches(field, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?$') AS number,
         regexp_matches(field, '^\d{1,2}/\d{1,2}/\d{4}$') AND try_strptime(field, '%m/%d/%Y') IS NOT NULL AS date
  FROM fields WHERE field <> ''),
counts AS (
  SELECT column_name, count(*) AS filled, count(*) FILTER (whole) AS wholes, count(*) FILTER (number) AS numbers,
         count(*) FILTER (date) AS dates, min(field) FILTER (NOT whole) AS no_whole,
         min(field) FILTER (NOT number) AS no_number, min(field) FILTER (NOT date) AS no_date
  FROM judged GROUP BY ALL)
SELECT column_name,
       CASE filled WHEN wholes THEN 'bigint' WHEN numbers THEN 'decimal' WHEN dates THEN 'date' ELSE 'string' END AS inferred_type,
       filled, numbers, dates,
       CASE WHEN filled IN (wholes, dates) THEN NULL WHEN filled = numbers THEN no_whole
            WHEN dates > numbers THEN no_date ELSE no_number END AS widened_by
FROM counts
