WITH months AS (SELECT YearMonth, count(*) AS n FROM wide_fact WHERE YearMonth IS NOT NULL GROUP BY ALL)
SELECT 'kpi_summary' AS panel, 'total_orders' AS label, '' AS sublabel, count(DISTINCT OrderID)::DOUBLE AS value
FROM fact
UNION ALL SELECT 'kpi_summary', 'total_revenue', '', coalesce(sum(PaymentValue::DECIMAL(28, 6))::DOUBLE, 0) FROM fact
UNION ALL SELECT 'kpi_summary', 'average_installments', '', coalesce(avg(Quantity), 0) FROM fact
UNION ALL SELECT 'kpi_summary', 'delayed_orders_count', '', count(DISTINCT OrderID)
          FROM fact WHERE DeliveryDelayDays > 0
UNION ALL SELECT 'payment_distribution', PaymentMethod, '', 100 * count(*) / (SELECT count(PaymentID) FROM fact)
          FROM wide_fact WHERE PaymentID IS NOT NULL GROUP BY PaymentMethod
UNION ALL SELECT 'payment_by_category', PaymentMethod, ProductCategory, count(*)
          FROM wide_fact WHERE ProductCategory != '' AND PaymentID IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'orders_by_month', YearMonth, '', n FROM months
UNION ALL (SELECT 'peak_month', YearMonth, '', n FROM months ORDER BY n DESC, YearMonth LIMIT 1)
UNION ALL SELECT 'orders_by_hour', (OrderTimeKey // 10000)::VARCHAR, '', count(*) FROM fact GROUP BY ALL
UNION ALL SELECT 'orders_by_season', Season, '', count(*) FROM wide_fact WHERE Season IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'delay_by_feedback', FeedbackScore::VARCHAR, '', avg(DeliveryDelayDays)
          FROM wide_fact WHERE FeedbackScore + DeliveryDelayDays IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'route_logistics', SellerState, UserState, 100 * count(*) FILTER (DeliveryDelayDays > 0) / count(*)
          FROM wide_fact WHERE SellerState || UserState IS NOT NULL GROUP BY ALL HAVING count(*) >= 10
UNION ALL (SELECT 'state_frequency_geo', UserState, '', count(*) AS n
           FROM fact GROUP BY ALL ORDER BY n DESC, UserState NULLS FIRST LIMIT 20)
