SELECT date_trunc('hour', updated_at) AS window_start, lower(coalesce(order_status, '')) AS order_status,
       count(DISTINCT update_id) FILTER (epoch(received_at - updated_at) <= 86400) AS on_time_updates,
       count(DISTINCT update_id) FILTER (epoch(received_at - updated_at) > 86400) AS late_updates
FROM order_updates GROUP BY ALL
