SELECT o.order_id, p.payment_id, (o.order_status = 'CANCELLED' OR p.payment_status = 'FAILED') AS revenue_lost
FROM raw_order_src o LEFT JOIN raw_payment_src p ON o.order_id = p.order_id
