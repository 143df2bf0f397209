SELECT order_id, customer_id, customer_name, country_code, order_date, order_created_ts, payment_ts, pay_latency_minutes,
  processing_days, product_code, quantity, unit_price, line_item_amount, tax_amount,
  CAST(ROUND(line_item_amount * 1.10, 2) AS DECIMAL(14,2)) AS gross_amount,
  order_status, channel, payment_mode, payment_status, order_value_segment, revenue_impact_status
FROM fact
