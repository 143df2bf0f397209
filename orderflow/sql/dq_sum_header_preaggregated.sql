WITH src AS (SELECT order_id, sum(amount) AS item_sum FROM stg_order_item GROUP BY order_id),
failures AS (SELECT DISTINCT t.order_id FROM src s JOIN tgt_sales t ON s.order_id = t.order_id WHERE s.item_sum <> t.total_amount)
SELECT CAST(('0x' || substr(md5(CAST(b.etl_nr AS VARCHAR) || '-TGT_SALES'), 1, 15)) AS BIGINT) AS dq_header_sk,
  'TGT_SALES' AS target_table_nm, 'SOURCE_TARGET_SUM_CHECK' AS dq_type_dc, b.controlm_o_dt,
  CASE WHEN (SELECT count(*) FROM failures) = 0 THEN 'P' ELSE 'F' END AS status_cd,
  CAST((SELECT count(*) FROM failures) AS BIGINT) AS failed_cnt,
  CAST((SELECT count(*) FROM tgt_sales) AS BIGINT) AS total_cnt, b.etl_nr, b.etl_recorded_gmts,
  'STG_ORDER_ITEM' AS source_table_nm
FROM audit_batch b
