SELECT item_id, CASE WHEN amount > 200 THEN 'HIGH_VALUE' WHEN amount BETWEEN 50 AND 200 THEN 'MID_VALUE' ELSE 'LOW_VALUE' END
  AS order_value_segment FROM raw_order_item_src
