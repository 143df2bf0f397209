SELECT order_id, CAST(count(*) AS BIGINT) AS fact_rows, CAST(sum(line_item_amount) AS DECIMAL(22,2)) AS line_amount
FROM fact WHERE order_id NOT IN (SELECT order_id FROM rollup) GROUP BY order_id
