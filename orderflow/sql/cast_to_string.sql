SELECT item_id, CAST(order_id AS VARCHAR) AS order_id_txt, CAST(amount AS VARCHAR) AS amount_txt,
  CAST(unit_price AS VARCHAR) AS price_txt FROM raw_order_item_src
