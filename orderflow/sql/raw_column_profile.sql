WITH txt_raw_customer_src AS (SELECT CAST(customer_id AS VARCHAR) AS customer_id, CAST(customer_name AS VARCHAR) AS customer_name, CAST(email_id AS VARCHAR) AS email_id, CAST(country_code AS VARCHAR) AS country_code, CAST(customer_status AS VARCHAR) AS customer_status, CAST(created_ts AS VARCHAR) AS created_ts, CAST(updated_ts AS VARCHAR) AS updated_ts, CAST(etl_nr AS VARCHAR) AS etl_nr FROM raw_customer_src),
txt_raw_order_src AS (SELECT CAST(order_id AS VARCHAR) AS order_id, CAST(customer_id AS VARCHAR) AS customer_id, CAST(order_date AS VARCHAR) AS order_date, CAST(order_status AS VARCHAR) AS order_status, CAST(channel AS VARCHAR) AS channel, CAST(created_ts AS VARCHAR) AS created_ts, CAST(updated_ts AS VARCHAR) AS updated_ts, CAST(etl_nr AS VARCHAR) AS etl_nr FROM raw_order_src),
txt_raw_order_item_src AS (SELECT CAST(order_id AS VARCHAR) AS order_id, CAST(item_id AS VARCHAR) AS item_id, CAST(product_code AS VARCHAR) AS product_code, CAST(quantity AS VARCHAR) AS quantity, CAST(unit_price AS VARCHAR) AS unit_price, CAST(amount AS VARCHAR) AS amount, CAST(updated_ts AS VARCHAR) AS updated_ts, CAST(etl_nr AS VARCHAR) AS etl_nr FROM raw_order_item_src),
txt_raw_payment_src AS (SELECT CAST(payment_id AS VARCHAR) AS payment_id, CAST(order_id AS VARCHAR) AS order_id, CAST(payment_mode AS VARCHAR) AS payment_mode, CAST(payment_status AS VARCHAR) AS payment_status, CAST(payment_amount AS VARCHAR) AS payment_amount, CAST(payment_ts AS VARCHAR) AS payment_ts, CAST(updated_ts AS VARCHAR) AS updated_ts, CAST(etl_nr AS VARCHAR) AS etl_nr FROM raw_payment_src)
SELECT 'raw_customer_src' AS table_name, column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT v) AS BIGINT) AS distinct_count,
  CASE WHEN column_name IN ('customer_name', 'email_id', 'country_code', 'customer_status') THEN CAST(count(*) FILTER (WHERE length(v) = 0) AS BIGINT) END AS empty_count,
  CASE WHEN column_name IN ('customer_name', 'email_id', 'country_code', 'customer_status') THEN CAST(count(*) FILTER (WHERE v <> trim(v)) AS BIGINT) END AS padded_count,
  CASE WHEN column_name IN ('customer_name', 'email_id', 'country_code', 'customer_status') THEN CAST(max(length(v)) AS INTEGER) END AS max_length
FROM txt_raw_customer_src UNPIVOT INCLUDE NULLS (v FOR column_name IN (customer_id, customer_name, email_id, country_code, customer_status, created_ts, updated_ts, etl_nr))
GROUP BY column_name
UNION ALL
SELECT 'raw_order_src' AS table_name, column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT v) AS BIGINT) AS distinct_count,
  CASE WHEN column_name IN ('order_status', 'channel') THEN CAST(count(*) FILTER (WHERE length(v) = 0) AS BIGINT) END AS empty_count,
  CASE WHEN column_name IN ('order_status', 'channel') THEN CAST(count(*) FILTER (WHERE v <> trim(v)) AS BIGINT) END AS padded_count,
  CASE WHEN column_name IN ('order_status', 'channel') THEN CAST(max(length(v)) AS INTEGER) END AS max_length
FROM txt_raw_order_src UNPIVOT INCLUDE NULLS (v FOR column_name IN (order_id, customer_id, order_date, order_status, channel, created_ts, updated_ts, etl_nr))
GROUP BY column_name
UNION ALL
SELECT 'raw_order_item_src' AS table_name, column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT v) AS BIGINT) AS distinct_count,
  CASE WHEN column_name IN ('product_code') THEN CAST(count(*) FILTER (WHERE length(v) = 0) AS BIGINT) END AS empty_count,
  CASE WHEN column_name IN ('product_code') THEN CAST(count(*) FILTER (WHERE v <> trim(v)) AS BIGINT) END AS padded_count,
  CASE WHEN column_name IN ('product_code') THEN CAST(max(length(v)) AS INTEGER) END AS max_length
FROM txt_raw_order_item_src UNPIVOT INCLUDE NULLS (v FOR column_name IN (order_id, item_id, product_code, quantity, unit_price, amount, updated_ts, etl_nr))
GROUP BY column_name
UNION ALL
SELECT 'raw_payment_src' AS table_name, column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT v) AS BIGINT) AS distinct_count,
  CASE WHEN column_name IN ('payment_mode', 'payment_status') THEN CAST(count(*) FILTER (WHERE length(v) = 0) AS BIGINT) END AS empty_count,
  CASE WHEN column_name IN ('payment_mode', 'payment_status') THEN CAST(count(*) FILTER (WHERE v <> trim(v)) AS BIGINT) END AS padded_count,
  CASE WHEN column_name IN ('payment_mode', 'payment_status') THEN CAST(max(length(v)) AS INTEGER) END AS max_length
FROM txt_raw_payment_src UNPIVOT INCLUDE NULLS (v FOR column_name IN (payment_id, order_id, payment_mode, payment_status, payment_amount, payment_ts, updated_ts, etl_nr))
GROUP BY column_name
