SELECT customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
  CAST(count(DISTINCT order_id) FILTER (WHERE revenue_impact_status = 'REVENUE_REALIZED') AS BIGINT) AS realized_orders,
  CAST(coalesce(sum(line_item_amount) FILTER (WHERE revenue_impact_status = 'REVENUE_REALIZED'), 0) AS DECIMAL(22,2)) AS realized_amount,
  min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM fact GROUP BY customer_id
