WITH used AS (SELECT * FROM wide_fact WHERE ProductCategory != '' AND PaymentMethod IS NOT NULL)
SELECT 'category' AS "Level", PaymentMethod, ProductCategory, count(*) AS TotalOrders FROM used GROUP BY ALL
UNION ALL
SELECT 'method', PaymentMethod, NULL, count(*) FROM used GROUP BY PaymentMethod
