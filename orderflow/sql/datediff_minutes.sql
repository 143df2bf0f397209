SELECT o.order_id, p.payment_id, o.created_ts, p.payment_ts,
  CAST(date_diff('minute', o.created_ts, p.payment_ts) AS BIGINT) AS minutes
FROM raw_order_src o JOIN raw_payment_src p ON o.order_id = p.order_id
