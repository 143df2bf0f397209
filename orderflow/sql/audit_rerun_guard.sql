WITH pub1 AS (SELECT * FROM fact1),
c AS (
  SELECT CAST(20241202001 AS BIGINT) AS etl_nr,
    CAST(count(*) FILTER (WHERE ROUND(line_item_amount + tax_amount, 2) <> gross_amount) AS BIGINT) AS failed_cnt,
    CAST(count(*) AS BIGINT) AS total_cnt FROM pub1
  UNION ALL
  SELECT CAST(20260202001 AS BIGINT),
    CAST(count(*) FILTER (WHERE ROUND(line_item_amount + tax_amount, 2) <> gross_amount) AS BIGINT),
    CAST(count(*) AS BIGINT) FROM pub_fact)
SELECT etl_nr, CAST(('0x' || substr(md5(CAST(etl_nr AS VARCHAR) || '-FCT_ORDER_ANALYTICS'), 1, 15)) AS BIGINT) AS dq_header_sk,
  CASE WHEN failed_cnt = 0 THEN 'P' ELSE 'F' END AS status_cd, failed_cnt, total_cnt, failed_cnt AS detail_rows
FROM c
