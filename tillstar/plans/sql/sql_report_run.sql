WITH measures (statement, measure) AS (
    SELECT 'total_orders', count(DISTINCT OrderID)::DOUBLE FROM fact
    UNION ALL SELECT 'total_revenue', sum(PaymentValue) FROM fact
    UNION ALL SELECT 'average_installments', avg(Quantity) FROM fact
    UNION ALL SELECT 'delayed_orders', count(DISTINCT OrderID) FROM fact WHERE DeliveryDelayCheck = 'TRUE'
    UNION ALL SELECT 'payment_distribution', count(*) FROM wide_fact WHERE PaymentID IS NOT NULL GROUP BY PaymentMethod
    UNION ALL SELECT 'orders_by_month', count(*) FROM wide_fact WHERE OrderDateKey IS NOT NULL GROUP BY YearMonth
    UNION ALL SELECT 'orders_by_hour', count(*) FROM fact GROUP BY OrderTimeKey // 10000
    UNION ALL SELECT 'orders_by_season', count(*) FROM wide_fact WHERE OrderDateKey IS NOT NULL GROUP BY Season
    UNION ALL SELECT 'delay_by_feedback', avg(DeliveryDelayDays) FROM wide_fact
              WHERE FeedbackScore + DeliveryDelayDays IS NOT NULL GROUP BY FeedbackScore
    UNION ALL SELECT 'route_logistics', count(*) FROM wide_fact
              WHERE SellerState || UserState IS NOT NULL GROUP BY SellerState, UserState HAVING count(*) >= 10
    UNION ALL SELECT 'payment_by_category', count(*) FROM wide_fact
              WHERE ProductCategory != '' AND PaymentID IS NOT NULL GROUP BY ProductCategory, PaymentMethod
    UNION ALL (SELECT 'top_states', count(*) AS n FROM fact GROUP BY UserState ORDER BY n DESC LIMIT 20)
)
SELECT statement, count(*) AS row_count, sum(measure) AS measure_total FROM measures GROUP BY statement
