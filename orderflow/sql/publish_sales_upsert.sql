SELECT * FROM rollup1 WHERE order_id NOT IN (SELECT order_id FROM rollup)
UNION ALL SELECT * FROM rollup
