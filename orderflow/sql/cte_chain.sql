WITH item_sums AS (SELECT order_id, CAST(sum(amount) AS DECIMAL(22,2)) AS total FROM raw_order_item_src GROUP BY order_id),
large AS (SELECT order_id, total FROM item_sums WHERE total > 1000)
SELECT o.order_id, o.customer_id, l.total FROM raw_order_src o JOIN large l ON o.order_id = l.order_id
