SELECT SellerState, UserState, len(spans) AS shipments,
       spans[(len(spans) * 50 + 99) // 100] AS p50_days, spans[(len(spans) * 90 + 99) // 100] AS p90_days,
       spans[(len(spans) * 99 + 99) // 100] AS p99_days, spans[-1] AS max_days
FROM (SELECT SellerState, UserState, list(ShippingDays ORDER BY ShippingDays) AS spans
      FROM wide_fact WHERE SellerState || UserState || ShippingDays IS NOT NULL GROUP BY ALL)
WHERE len(spans) >= 10
