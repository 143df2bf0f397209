WITH spellings AS (
  SELECT 'raw_customer_src' AS table_name, 'country_code' AS column_name, country_code AS code_value, count(*) AS row_count FROM raw_customer_src GROUP BY country_code
  UNION ALL SELECT 'raw_customer_src' AS table_name, 'customer_status' AS column_name, customer_status AS code_value, count(*) AS row_count FROM raw_customer_src GROUP BY customer_status
  UNION ALL SELECT 'raw_order_src' AS table_name, 'order_status' AS column_name, order_status AS code_value, count(*) AS row_count FROM raw_order_src GROUP BY order_status
  UNION ALL SELECT 'raw_order_src' AS table_name, 'channel' AS column_name, channel AS code_value, count(*) AS row_count FROM raw_order_src GROUP BY channel
  UNION ALL SELECT 'raw_order_item_src' AS table_name, 'product_code' AS column_name, product_code AS code_value, count(*) AS row_count FROM raw_order_item_src GROUP BY product_code
  UNION ALL SELECT 'raw_payment_src' AS table_name, 'payment_mode' AS column_name, payment_mode AS code_value, count(*) AS row_count FROM raw_payment_src GROUP BY payment_mode
  UNION ALL SELECT 'raw_payment_src' AS table_name, 'payment_status' AS column_name, payment_status AS code_value, count(*) AS row_count FROM raw_payment_src GROUP BY payment_status),
codes AS (
  SELECT *, lower(regexp_replace(code_value, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS code FROM spellings WHERE code_value IS NOT NULL)
SELECT table_name, column_name, code_value, row_count,
  first_value(code_value) OVER (PARTITION BY table_name, column_name, code ORDER BY row_count DESC, code_value) AS main_value
FROM codes WHERE code <> '' QUALIFY count(*) OVER (PARTITION BY table_name, column_name, code) > 1
