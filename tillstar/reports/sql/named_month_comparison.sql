WITH counts AS (
    SELECT YearMonth, dimension, member, count(*) AS n
    FROM (SELECT YearMonth, '' AS total, coalesce(UserState, '') AS state, coalesce(ProductCategory, '') AS category,
                 coalesce(PaymentMethod, '') AS payment_method
          FROM wide_fact WHERE YearMonth IS NOT NULL)
    UNPIVOT (member FOR dimension IN (total, state, category, payment_method))
    GROUP BY ALL
),
compared AS (
    SELECT YearMonth, dimension, member, coalesce(n, 0) AS OrderCount, coalesce(named_n, 0) AS named_count
    FROM (SELECT DISTINCT strftime(calendar_day, '%Y-%m') AS YearMonth FROM date_d)
    CROSS JOIN (SELECT dimension, member FROM counts UNION SELECT 'total', '')
    LEFT JOIN counts USING (YearMonth, dimension, member)
    LEFT JOIN (SELECT dimension, member, n AS named_n FROM counts WHERE YearMonth = '2017-11') USING (dimension, member)
)
SELECT c.*, (c.OrderCount - c.named_count) / nullif(t.OrderCount - t.named_count, 0) AS gap_share
FROM compared c JOIN compared t ON t.YearMonth = c.YearMonth AND t.dimension = 'total'
WHERE c.dimension = 'total' OR c.OrderCount + c.named_count > 0
