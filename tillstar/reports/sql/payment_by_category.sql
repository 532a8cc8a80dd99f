SELECT ProductCategory, PaymentMethod, count(*) AS TotalOrders
FROM wide_fact WHERE ProductCategory != '' AND PaymentMethod IS NOT NULL
GROUP BY ALL ORDER BY ProductCategory, TotalOrders DESC, PaymentMethod
