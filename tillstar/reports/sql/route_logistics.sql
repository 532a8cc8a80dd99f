SELECT SellerState, UserState, count(*) AS TotalOrders,
       count(*) FILTER (DeliveryDelayCheck = 'TRUE') AS TotalOrdersDelayed,
       avg(DeliveryDelayDays) AS AverageDeliveryDelay, avg(ShippingDays) AS AvgShippingDays,
       100 * TotalOrdersDelayed / TotalOrders AS DelayPercentage
FROM wide_fact WHERE SellerState IS NOT NULL AND UserState IS NOT NULL
GROUP BY SellerState, UserState HAVING TotalOrders >= 10
ORDER BY TotalOrders DESC, AverageDeliveryDelay DESC, SellerState, UserState
