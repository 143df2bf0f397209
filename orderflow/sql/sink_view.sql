SELECT o.order_id, o.customer_id, c.customer_name, c.country_code,
  CAST(sum(i.quantity) AS BIGINT) AS total_qty, CAST(sum(i.amount) AS DECIMAL(22,2)) AS total_amount, p.payment_status
FROM raw_order_src o JOIN raw_customer_src c ON o.customer_id = c.customer_id
JOIN raw_order_item_src i ON o.order_id = i.order_id JOIN raw_payment_src p ON o.order_id = p.order_id
GROUP BY o.order_id, o.customer_id, c.customer_name, c.country_code, p.payment_status
