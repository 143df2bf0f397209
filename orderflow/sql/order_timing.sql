SELECT o.order_id, p.payment_id, o.created_ts, p.payment_ts, o.updated_ts,
  CAST(date_diff('minute', o.created_ts, p.payment_ts) AS BIGINT) AS pay_latency_minutes,
  CAST(date_diff('day', o.created_ts, o.updated_ts) AS BIGINT) AS processing_days
FROM stg_order o LEFT JOIN stg_payment p ON o.order_id = p.order_id
