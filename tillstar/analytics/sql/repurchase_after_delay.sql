WITH firsts AS (
    SELECT * FROM unique_orders WHERE order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY order_date, order_id) = 1
)
SELECT year(order_date)::INT AS first_year,
       CASE WHEN days_late IS NULL THEN 'unknown' WHEN days_late > 0 THEN 'late' ELSE 'on_time' END AS first_delivery,
       count(*) AS buyers, count(*) FILTER (came_back) AS returned, returned / buyers AS return_rate
FROM (SELECT *, EXISTS (SELECT 1 FROM order_dataset o
                        WHERE o.user_name = f.user_name AND o.order_date > f.order_date
                          AND o.order_date <= f.order_date + INTERVAL 90 DAY) AS came_back
      FROM firsts f)
GROUP BY first_year, first_delivery
