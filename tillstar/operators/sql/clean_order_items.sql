SELECT * FROM order_item_d
