WITH r1 AS (
  SELECT * FROM (SELECT DISTINCT order_id, customer_id, order_date, order_status, channel, created_ts, updated_ts, etl_nr,
      row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC NULLS LAST, etl_nr DESC NULLS LAST,
        order_status DESC NULLS LAST, channel DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST,
        created_ts DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM raw_order_src WHERE etl_nr <= 20241202001)) WHERE rn = 1),
hw AS (SELECT count(*) AS n, max(updated_ts) AS m FROM r1),
cand AS (SELECT * FROM raw_order_src WHERE (SELECT n FROM hw) = 0 OR updated_ts > (SELECT m FROM hw)),
u AS (SELECT order_id, customer_id, order_date, order_status, channel, created_ts, updated_ts, etl_nr FROM r1
      UNION SELECT order_id, customer_id, order_date, order_status, channel, created_ts, updated_ts, etl_nr FROM cand),
best AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC NULLS LAST, etl_nr DESC NULLS LAST,
        order_status DESC NULLS LAST, channel DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST,
        created_ts DESC NULLS LAST) AS rn FROM u)
SELECT order_id, customer_id, order_date, order_status, channel, created_ts, updated_ts FROM best WHERE rn = 1
