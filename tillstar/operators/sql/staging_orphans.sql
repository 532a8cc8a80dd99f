SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'order_item_dataset', 'order_id', order_id FROM order_item_dataset ANTI JOIN order_dataset USING (order_id)
    UNION ALL
    SELECT 'payment_dataset', 'order_id', order_id FROM payment_dataset ANTI JOIN order_dataset USING (order_id)
    UNION ALL
    SELECT 'feedback_dataset', 'order_id', order_id FROM feedback_dataset ANTI JOIN order_dataset USING (order_id)
    UNION ALL
    SELECT 'order_item_dataset', 'product_id', product_id
    FROM order_item_dataset ANTI JOIN products_dataset USING (product_id)
    UNION ALL
    SELECT 'order_item_dataset', 'seller_id', seller_id
    FROM order_item_dataset ANTI JOIN seller_dataset USING (seller_id)
    UNION ALL
    SELECT 'order_dataset', 'user_name', user_name FROM order_dataset ANTI JOIN user_dataset USING (user_name)
) AS orphans (table_name, column_name, missing_id)
GROUP BY ALL
