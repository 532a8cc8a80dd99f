SELECT hour(order_date)::INT AS OrderHour, count(*) AS OrderCount
FROM fact JOIN unique_orders ON order_id = OrderID GROUP BY ALL ORDER BY OrderHour NULLS FIRST
