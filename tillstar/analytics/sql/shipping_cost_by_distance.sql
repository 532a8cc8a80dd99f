WITH places AS (
    SELECT lower(state_name) AS place, radians(arg_min(latitude, state_name)) AS lat,
           radians(arg_min(longitude, state_name)) AS lon
    FROM state_coordinates GROUP BY ALL
),
angles AS (
    SELECT *, sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lon - b.lon) AS cosine
    FROM sold_units LEFT JOIN seller_dataset USING (seller_id)
    LEFT JOIN places a ON a.place = lower(seller_state)
    LEFT JOIN places b ON b.place = lower(customer_state)
)
SELECT (floor(6371 * acos(round(cosine, 14)) / 250) * 250)::INT AS band_km, count(*) AS units,
       avg(shipping_cost) AS mean_shipping_cost, avg(delivered_date::DATE - pickup_date::DATE) AS mean_shipping_days
FROM angles GROUP BY band_km
