WITH merged AS (
    SELECT DISTINCT * FROM facts_by_origin
    WHERE origin = 'feed' OR OrderID NOT IN (SELECT order_id FROM order_updates)
),
cells AS (
    SELECT fact_column, id,
           CASE WHEN fact_column LIKE '%DateKey' THEN 'date_d' WHEN fact_column LIKE '%TimeKey' THEN 'times_d'
                ELSE 'dim_' || lower(fact_column[:-3]) || 's' END AS dimension
    FROM (SELECT COLUMNS('Key$|(User|Product|Seller|Payment|Feedback)ID')::VARCHAR FROM merged)
    UNPIVOT INCLUDE NULLS (id FOR fact_column IN (COLUMNS(*)))
),
listed (dimension, id) AS (
    SELECT 'dim_users', user_id FROM users_d
    UNION SELECT 'dim_feedbacks', feedback_id FROM feedback_d
    UNION SELECT 'dim_payments', payment_id FROM payment_d
    UNION SELECT 'dim_products', product_id FROM products_d
    UNION SELECT 'dim_sellers', seller_id FROM sellers_d
    UNION SELECT 'date_d', DateKey::VARCHAR FROM date_d
    UNION SELECT 'times_d', TimeKey::VARCHAR FROM times_d
)
SELECT fact_column, c.dimension, count(*) - count(c.id) AS null_rows, count(c.id) AS checked_rows,
       count(c.id) FILTER (l.id IS NULL) AS orphan_rows, count(DISTINCT c.id) FILTER (l.id IS NULL) AS orphan_keys
FROM cells c LEFT JOIN listed l ON l.dimension = c.dimension AND l.id = c.id
GROUP BY ALL
