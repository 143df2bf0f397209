WITH s AS (SELECT order_id, CAST(sum(amount) AS DECIMAL(22,2)) AS item_sum FROM raw_order_item_src GROUP BY order_id)
SELECT s.order_id, p.payment_id, s.item_sum, p.payment_amount
FROM s JOIN raw_payment_src p ON s.order_id = p.order_id WHERE p.payment_amount <> s.item_sum
