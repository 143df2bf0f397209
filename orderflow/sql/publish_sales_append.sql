SELECT * FROM tgt_sales
