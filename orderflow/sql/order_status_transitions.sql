WITH v AS (SELECT DISTINCT order_id, updated_ts, order_status FROM raw_order_src WHERE updated_ts IS NOT NULL),
p AS (SELECT order_id, lag(order_status) OVER w AS from_status, order_status AS to_status, row_number() OVER w AS rn
      FROM v WINDOW w AS (PARTITION BY order_id ORDER BY updated_ts ASC, order_status ASC NULLS FIRST))
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM p WHERE rn > 1 AND from_status IS DISTINCT FROM to_status GROUP BY from_status, to_status
