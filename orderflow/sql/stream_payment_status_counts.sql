SELECT payment_status, CAST(count(*) AS BIGINT) AS payments FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY updated_ts DESC NULLS LAST, etl_nr DESC NULLS LAST,
      payment_status DESC NULLS LAST, payment_mode DESC NULLS LAST, payment_amount DESC NULLS LAST,
      payment_ts DESC NULLS LAST, order_id DESC NULLS LAST) AS rn
  FROM raw_payment_src) WHERE rn = 1 GROUP BY payment_status
