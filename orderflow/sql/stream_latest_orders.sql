SELECT order_id, customer_id, order_date, order_status, channel, created_ts, updated_ts, etl_nr FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC NULLS LAST, etl_nr DESC NULLS LAST,
      order_status DESC NULLS LAST, channel DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST,
      created_ts DESC NULLS LAST) AS rn
  FROM raw_order_src) WHERE rn = 1
