SELECT order_id, CAST(sum(amount) AS DECIMAL(22,2)) AS item_sum FROM raw_order_item_src GROUP BY order_id
