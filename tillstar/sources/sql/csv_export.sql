SELECT row_id,
       array_to_string(
           [if(regexp_matches(cell, '[,"\r\n]'), '"' || replace(cell, '"', '""') || '"', coalesce(cell, ''))
            FOR cell IN [row_id::VARCHAR, order_id, order_item_id, price, shipping_cost, product_weight_g,
                         customer_zip_code, customer_city, order_status, order_date, delivered_date,
                         estimated_time_delivery, pickup_limit_date]], ',') AS record
FROM order_export
