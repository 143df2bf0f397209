WITH checked AS (
  SELECT *, CAST(coalesce(round(line_item_amount + tax_amount, 2) <> gross_amount, false) AS INTEGER) AS failed FROM pub_fact),
found AS (
  SELECT 'product_code' AS column_name, product_code AS column_value, count(*) AS fact_rows, CAST(sum(failed) AS BIGINT) AS failed_rows FROM checked GROUP BY product_code
  UNION ALL SELECT 'country_code' AS column_name, country_code AS column_value, count(*) AS fact_rows, CAST(sum(failed) AS BIGINT) AS failed_rows FROM checked GROUP BY country_code
  UNION ALL SELECT 'order_status' AS column_name, order_status AS column_value, count(*) AS fact_rows, CAST(sum(failed) AS BIGINT) AS failed_rows FROM checked GROUP BY order_status
  UNION ALL SELECT 'channel' AS column_name, channel AS column_value, count(*) AS fact_rows, CAST(sum(failed) AS BIGINT) AS failed_rows FROM checked GROUP BY channel
  UNION ALL SELECT 'payment_mode' AS column_name, payment_mode AS column_value, count(*) AS fact_rows, CAST(sum(failed) AS BIGINT) AS failed_rows FROM checked GROUP BY payment_mode
  UNION ALL SELECT 'payment_status' AS column_name, payment_status AS column_value, count(*) AS fact_rows, CAST(sum(failed) AS BIGINT) AS failed_rows FROM checked GROUP BY payment_status
  UNION ALL SELECT 'order_value_segment' AS column_name, order_value_segment AS column_value, count(*) AS fact_rows, CAST(sum(failed) AS BIGINT) AS failed_rows FROM checked GROUP BY order_value_segment
  UNION ALL SELECT 'revenue_impact_status' AS column_name, revenue_impact_status AS column_value, count(*) AS fact_rows, CAST(sum(failed) AS BIGINT) AS failed_rows FROM checked GROUP BY revenue_impact_status)
SELECT *, failed_rows / fact_rows AS failure_rate, failed_rows / nullif((SELECT sum(failed) FROM checked), 0) AS failure_share FROM found
