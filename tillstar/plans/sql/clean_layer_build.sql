SELECT 'payment_d' AS table_name, count(*) AS row_count, count(DISTINCT payment_id) AS distinct_ids,
       (SELECT coalesce(sum(payment_value::DECIMAL(28, 6)), 0)::DOUBLE FROM payment_dataset) AS amount
FROM payment_d
UNION ALL
SELECT 'order_item_d', count(*), count(DISTINCT order_id),
       coalesce(sum((price + shipping_cost)::DECIMAL(28, 6)), 0)::DOUBLE
FROM order_item_d
UNION ALL SELECT 'feedback_d', count(*), count(DISTINCT feedback_id), NULL FROM feedback_d
UNION ALL SELECT 'products_d', count(*), count(DISTINCT product_id), NULL FROM products_d
UNION ALL SELECT 'sellers_d', count(*), count(DISTINCT seller_id), NULL FROM sellers_d
UNION ALL SELECT 'users_d', count(*), count(DISTINCT user_id), NULL FROM users_d
UNION ALL SELECT 'orders_d', count(*), count(DISTINCT order_id), NULL FROM orders_d
UNION ALL SELECT 'date_d', count(*), count(DISTINCT DateKey), NULL FROM date_d
UNION ALL SELECT 'times_d', count(*), count(DISTINCT TimeKey), NULL FROM times_d
