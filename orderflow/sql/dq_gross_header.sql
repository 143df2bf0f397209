SELECT CAST(('0x' || substr(md5(CAST(b.etl_nr AS VARCHAR) || '-FCT_ORDER_ANALYTICS'), 1, 15)) AS BIGINT) AS dq_header_sk,
  'FCT_ORDER_ANALYTICS' AS target_table_nm, 'GROSS_AMOUNT_INTEGRITY_CHECK' AS dq_type_dc, b.controlm_o_dt,
  CASE WHEN f.failed_cnt = 0 THEN 'P' ELSE 'F' END AS status_cd, f.failed_cnt, f.total_cnt, b.etl_nr,
  b.etl_recorded_gmts, 'FCT_ORDER_ANALYTICS' AS source_table_nm
FROM audit_batch b, (SELECT CAST(count(*) FILTER (WHERE ROUND(line_item_amount + tax_amount, 2) <> gross_amount) AS BIGINT) AS failed_cnt,
                            CAST(count(*) AS BIGINT) AS total_cnt FROM pub_fact) f
