SELECT count(DISTINCT OrderID) FILTER (DeliveryDelayCheck = 'TRUE') AS delayed_orders_count FROM fact
