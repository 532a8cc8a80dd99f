SELECT * FROM order_dataset
