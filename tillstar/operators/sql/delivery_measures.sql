SELECT DISTINCT OrderID AS order_id, DeliveryDelayCheck, DeliveryDelayDays, ShippingDays FROM fact
