WITH src AS (
  SELECT order_id, customer_id, customer_name, country_code, order_date, order_created_ts, payment_ts, pay_latency_minutes,
    processing_days, product_code, quantity, unit_price, line_item_amount, tax_amount,
    CAST(ROUND(line_item_amount * 1.10, 2) AS DECIMAL(14,2)) AS gross_amount,
    order_status, channel, payment_mode, payment_status, order_value_segment, revenue_impact_status
  FROM fact),
ok AS (
  SELECT * FROM src WHERE NOT (
    coalesce(regexp_matches(customer_name, '[|\r\n]'), false) OR coalesce(regexp_matches(country_code, '[|\r\n]'), false)
    OR coalesce(regexp_matches(product_code, '[|\r\n]'), false) OR coalesce(regexp_matches(order_status, '[|\r\n]'), false)
    OR coalesce(regexp_matches(channel, '[|\r\n]'), false) OR coalesce(regexp_matches(payment_mode, '[|\r\n]'), false)
    OR coalesce(regexp_matches(payment_status, '[|\r\n]'), false)
    OR coalesce(regexp_matches(order_value_segment, '[|\r\n]'), false)
    OR coalesce(regexp_matches(revenue_impact_status, '[|\r\n]'), false)))
SELECT order_id, customer_id, nullif(customer_name, '') AS customer_name, nullif(country_code, '') AS country_code, order_date,
  order_created_ts, payment_ts, pay_latency_minutes, processing_days, nullif(product_code, '') AS product_code, quantity,
  unit_price, line_item_amount, tax_amount, gross_amount, nullif(order_status, '') AS order_status,
  nullif(channel, '') AS channel, nullif(payment_mode, '') AS payment_mode, nullif(payment_status, '') AS payment_status,
  nullif(order_value_segment, '') AS order_value_segment, nullif(revenue_impact_status, '') AS revenue_impact_status
FROM ok
