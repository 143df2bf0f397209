SELECT CASE WHEN failed_cnt = 0 THEN 'P' ELSE 'F' END AS status_cd, failed_cnt, total_cnt
FROM (SELECT CAST(count(*) FILTER (WHERE ROUND(line_item_amount + tax_amount, 2) <> gross_amount) AS BIGINT) AS failed_cnt,
             CAST(count(*) AS BIGINT) AS total_cnt FROM fact) t
