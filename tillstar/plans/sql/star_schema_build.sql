WITH keys AS (
    SELECT 'dim_users' AS table_name, user_id AS id FROM users_d
    UNION ALL SELECT 'dim_feedbacks', feedback_id FROM feedback_d
    UNION ALL SELECT 'dim_payments', payment_id FROM payment_d
    UNION ALL SELECT 'dim_products', product_id FROM products_d
    UNION ALL SELECT 'dim_sellers', seller_id FROM sellers_d
    UNION ALL SELECT 'date_d', DateKey::VARCHAR FROM date_d
    UNION ALL SELECT 'times_d', TimeKey::VARCHAR FROM times_d
),
checked AS (
    SELECT table_name, id IS NULL OR count(*) OVER (PARTITION BY table_name, id) > 1 AS bad FROM keys
    UNION ALL
    SELECT 'fact_order_items',
           UserID NOT IN (SELECT user_id FROM users_d) OR ProductID NOT IN (SELECT product_id FROM products_d)
           OR SellerID NOT IN (SELECT seller_id FROM sellers_d)
    FROM fact
)
SELECT table_name, count(*) AS row_count, count(*) FILTER (bad) AS bad_rows,
       NOT EXISTS (SELECT 1 FROM checked WHERE bad) AS published
FROM checked GROUP BY table_name
