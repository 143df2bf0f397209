SELECT o.order_id, p.payment_id, p.payment_status FROM raw_order_src o LEFT JOIN raw_payment_src p ON o.order_id = p.order_id
