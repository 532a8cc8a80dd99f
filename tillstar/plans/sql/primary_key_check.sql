WITH keys (table_name, id) AS (
    SELECT 'dim_users', user_id FROM users_d
    UNION ALL SELECT 'dim_feedbacks', feedback_id FROM feedback_d
    UNION ALL SELECT 'dim_payments', payment_id FROM payment_d
    UNION ALL SELECT 'dim_products', product_id FROM products_d
    UNION ALL SELECT 'dim_sellers', seller_id FROM sellers_d
    UNION ALL SELECT 'date_d', DateKey::VARCHAR FROM date_d
    UNION ALL SELECT 'times_d', TimeKey::VARCHAR FROM times_d
    UNION ALL SELECT 'order_dataset', order_id FROM order_dataset
    UNION ALL SELECT 'user_dataset', user_name FROM user_dataset
    UNION ALL SELECT 'feedback_dataset', feedback_id FROM feedback_dataset
    UNION ALL SELECT 'payment_dataset', payment_sequential || ' ' || order_id FROM payment_dataset
    UNION ALL SELECT 'order_item_dataset', order_item_id || ' ' || order_id FROM order_item_dataset
)
SELECT table_name, count(*) AS row_count, count(*) - count(id) AS null_key_rows,
       count(DISTINCT id) FILTER (holders > 1) AS repeated_keys, count(id) - count(DISTINCT id) AS surplus_rows,
       count(*) = count(DISTINCT id) AS passed
FROM (SELECT *, count(*) OVER (PARTITION BY table_name, id) AS holders FROM keys)
GROUP BY table_name
