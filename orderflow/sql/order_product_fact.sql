SELECT * FROM order_product
