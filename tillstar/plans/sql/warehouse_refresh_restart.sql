SELECT table_name, row_count, if(table_name LIKE '%\_d' ESCAPE '\', 1, 2) AS built_in_run,
       NOT EXISTS (SELECT 1 FROM wide_fact
                   WHERE UserState IS NULL
                      OR (ProductID IS NOT NULL AND ProductCategory || SellerState IS NULL)) AS published
FROM (
    SELECT unnest(['payment_d', 'dim_payments']), count(*) FROM payment_d
    UNION ALL SELECT unnest(['feedback_d', 'dim_feedbacks']), count(*) FROM feedback_d
    UNION ALL SELECT unnest(['products_d', 'dim_products']), count(*) FROM products_d
    UNION ALL SELECT unnest(['sellers_d', 'dim_sellers']), count(*) FROM sellers_d
    UNION ALL SELECT unnest(['users_d', 'dim_users']), count(*) FROM users_d
    UNION ALL SELECT 'order_item_d', count(*) FROM order_item_d
    UNION ALL SELECT 'orders_d', count(*) FROM orders_d
    UNION ALL SELECT 'date_d', count(*) FROM date_d
    UNION ALL SELECT 'times_d', count(*) FROM times_d
    UNION ALL SELECT 'fact_order_items', count(*) FROM fact
) AS sizes (table_name, row_count)
