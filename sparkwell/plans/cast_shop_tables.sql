WITH dates AS (
  SELECT 'shop_customers' AS table_name, 'signup_date' AS column_name, signup_date AS old FROM shop_customers
  UNION ALL SELECT 'shop_orders', 'order_date', order_date FROM shop_orders),
prices AS (SELECT trim(price) AS old, regexp_matches(trim(price), '^[+-]?[0-9]+(\.[0-9]+)?$') AS fits FROM shop_products),
cast_values AS (
  SELECT table_name, column_name, 'date' AS target_type, old IS NULL AS missing, false AS altered,
         coalesce(regexp_matches(trim(old), '^\d{4}-\d{2}-\d{2}$') AND try_strptime(trim(old), '%Y-%m-%d') IS NOT NULL, false) AS fits
  FROM dates
  UNION ALL SELECT 'shop_products', 'price', 'decimal(18,2)', old IS NULL,
                   coalesce(fits AND try_cast(old AS DECIMAL(38,12)) <> round(try_cast(old AS DECIMAL(38,12)), 2), false),
                   coalesce(fits, false) FROM prices
  UNION ALL SELECT 'shop_order_items', 'quantity', 'int', quantity IS NULL, coalesce(quantity <> trunc(quantity), false),
                   coalesce(NOT isnan(quantity) AND abs(trunc(quantity)) <= 2147483647, false) FROM shop_order_items)
SELECT table_name, column_name, target_type, count(*) AS total_rows, count(*) FILTER (missing) AS nulls,
       count(*) FILTER (fits) AS converted, count(*) FILTER (fits AND altered) AS altered,
       count(*) FILTER (NOT missing AND NOT fits) AS failed
FROM cast_values GROUP BY ALL
