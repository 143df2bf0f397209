SELECT o.order_id,
  CASE WHEN o.order_status = 'CANCELLED' OR p.payment_status = 'FAILED' THEN 'REVENUE_LOST'
       WHEN p.payment_status = 'COMPLETED' THEN 'REVENUE_REALIZED' ELSE 'REVENUE_PENDING' END AS revenue_impact_status
FROM raw_order_src o LEFT JOIN raw_payment_src p ON o.order_id = p.order_id
