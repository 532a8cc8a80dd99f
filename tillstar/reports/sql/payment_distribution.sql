SELECT PaymentMethod, count(*) AS "Count", 100 * count(*) / (SELECT count(PaymentID) FROM fact) AS Percentage
FROM wide_fact WHERE PaymentMethod IS NOT NULL GROUP BY PaymentMethod
