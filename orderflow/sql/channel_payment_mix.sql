SELECT channel, payment_mode, CAST(count(*) AS BIGINT) AS fact_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
  CAST(sum(line_item_amount) AS DECIMAL(22,2)) AS line_amount,
  CAST(count(*) AS DOUBLE) / (SELECT CAST(count(*) AS DOUBLE) FROM fact) AS share_of_rows
FROM fact GROUP BY channel, payment_mode
