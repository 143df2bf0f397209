SELECT order_date, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS fact_rows,
  CAST(coalesce(sum(line_item_amount) FILTER (WHERE revenue_impact_status = 'REVENUE_REALIZED'), 0) AS DECIMAL(22,2)) AS realized_amount,
  CAST(coalesce(sum(line_item_amount) FILTER (WHERE revenue_impact_status = 'REVENUE_PENDING'), 0) AS DECIMAL(22,2)) AS pending_amount,
  CAST(coalesce(sum(line_item_amount) FILTER (WHERE revenue_impact_status = 'REVENUE_LOST'), 0) AS DECIMAL(22,2)) AS lost_amount
FROM fact GROUP BY order_date
