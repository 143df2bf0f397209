SELECT order_id, CAST(sum(amount) AS DECIMAL(22,2)) AS item_sum, max(amount) AS max_amount
FROM raw_order_item_src GROUP BY order_id HAVING sum(amount) <> max(amount)
