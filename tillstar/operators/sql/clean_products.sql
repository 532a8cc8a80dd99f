SELECT * FROM products_d
