SELECT order_id, order_status, estimated_time_delivery, delivered_date, updated_at, first_updated_at, updates
FROM latest_updates
JOIN (SELECT order_id, min(updated_at) AS first_updated_at, count(DISTINCT update_id) AS updates
      FROM order_updates GROUP BY ALL) USING (order_id)
