SELECT CASE WHEN n = 0 THEN 'P' ELSE 'F' END AS status_cd, n AS failed_cnt
FROM (SELECT CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS n FROM raw_order_item_src)
