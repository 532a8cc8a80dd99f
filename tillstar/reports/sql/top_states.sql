SELECT UserState AS State, count(*) AS PurchaseFrequency FROM fact
GROUP BY ALL ORDER BY PurchaseFrequency DESC, State NULLS FIRST LIMIT 20
