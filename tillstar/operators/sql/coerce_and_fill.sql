SELECT row_id,
       coalesce(max(cell) FILTER (column_name = 'order_id'), '') AS order_id,
       coalesce(max(whole) FILTER (column_name = 'order_item_id'), 0) AS order_item_id,
       coalesce(max(number) FILTER (column_name = 'price'), 0) AS price,
       coalesce(max(number) FILTER (column_name = 'shipping_cost'), 0) AS shipping_cost,
       coalesce(max(whole) FILTER (column_name = 'product_weight_g'), 0) AS product_weight_g,
       coalesce(max(whole) FILTER (column_name = 'customer_zip_code'), 0) AS customer_zip_code,
       coalesce(max(cell) FILTER (column_name = 'customer_city'), '') AS customer_city,
       coalesce(max(cell) FILTER (column_name = 'order_status'), '') AS order_status,
       max(moment) FILTER (column_name = 'order_date') AS order_date,
       max(moment) FILTER (column_name = 'delivered_date') AS delivered_date,
       max(moment) FILTER (column_name = 'estimated_time_delivery') AS estimated_time_delivery,
       coalesce(max(cell) FILTER (column_name = 'pickup_limit_date'), '') AS pickup_limit_date
FROM export_cells GROUP BY row_id
