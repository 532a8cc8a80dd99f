SELECT * REPLACE (
    (SELECT moment FROM export_cells WHERE row_id = e.row_id AND column_name = 'order_date') AS order_date,
    (SELECT moment FROM export_cells WHERE row_id = e.row_id AND column_name = 'delivered_date') AS delivered_date,
    (SELECT moment FROM export_cells WHERE row_id = e.row_id AND column_name = 'pickup_limit_date') AS pickup_limit_date
)
FROM order_export e
