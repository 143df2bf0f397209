SELECT payment_mode, channel, CAST(count(*) AS BIGINT) AS paid_rows,
  CAST(count(*) FILTER (WHERE payment_status = 'FAILED') AS BIGINT) AS failed_rows,
  CAST(count(*) FILTER (WHERE payment_status = 'FAILED') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS failure_rate
FROM fact WHERE payment_status IS NOT NULL GROUP BY payment_mode, channel
