SELECT DISTINCT OrderID AS order_id, COLUMNS('Key$') FROM fact
