SELECT State, PurchaseFrequency, arg_min(latitude, state_name) AS Latitude, arg_min(longitude, state_name) AS Longitude
FROM (SELECT UserState AS State, count(*) AS PurchaseFrequency FROM fact GROUP BY ALL)
LEFT JOIN state_coordinates ON lower(state_name) = lower(State)
GROUP BY ALL ORDER BY PurchaseFrequency DESC, State NULLS FIRST LIMIT 20
