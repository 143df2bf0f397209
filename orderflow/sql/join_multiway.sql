SELECT o.order_id, o.customer_id, i.item_id, p.payment_id
FROM raw_order_src o JOIN raw_customer_src c ON o.customer_id = c.customer_id
JOIN raw_order_item_src i ON o.order_id = i.order_id JOIN raw_payment_src p ON o.order_id = p.order_id
