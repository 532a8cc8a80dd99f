SELECT * FROM orders_d
