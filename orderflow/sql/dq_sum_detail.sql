WITH src AS (SELECT order_id, sum(amount) AS item_sum FROM stg_order_item GROUP BY order_id)
SELECT CAST(('0x' || substr(md5(CAST(t.order_id AS VARCHAR) || '-' || CAST(b.etl_nr AS VARCHAR)), 1, 15)) AS BIGINT) AS dq_detail_sk,
  CAST(('0x' || substr(md5(CAST(b.etl_nr AS VARCHAR) || '-TGT_SALES'), 1, 15)) AS BIGINT) AS dq_header_sk,
  b.controlm_o_dt, CAST(t.order_id AS VARCHAR) AS record_id, b.etl_nr, b.etl_recorded_gmts,
  CAST(CAST(s.item_sum AS DECIMAL(22,2)) AS VARCHAR) AS src_failed_value_txt, 'TOTAL_AMOUNT' AS src_failed_cde_txt,
  'ORDER_ID=' || CAST(t.order_id AS VARCHAR) AS key_cde_txt,
  CAST(t.total_amount AS VARCHAR) AS tgt_failed_value_txt, 'TOTAL_AMOUNT' AS tgt_failed_cde_txt
FROM src s JOIN tgt_sales t ON s.order_id = t.order_id, audit_batch b
WHERE s.item_sum <> t.total_amount
