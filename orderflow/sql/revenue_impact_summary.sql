SELECT revenue_impact_status, CAST(count(*) AS BIGINT) AS fact_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
  CAST(sum(line_item_amount) AS DECIMAL(22,2)) AS line_amount, CAST(sum(gross_amount) AS DECIMAL(24,2)) AS gross_amount
FROM fact GROUP BY revenue_impact_status
