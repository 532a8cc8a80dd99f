SELECT * FROM (
    SELECT order_id, user_name, (estimated_time_delivery::DATE + 1)::TIMESTAMP AS deadline,
           (SELECT min(updated_at) FROM order_updates u
            WHERE u.order_id = l.order_id
              AND lower(u.order_status) IN ('delivered', 'canceled', 'unavailable')) AS closed_at
    FROM latest_updates l
)
WHERE deadline <= (SELECT max(updated_at) FROM order_updates) AND (closed_at IS NULL OR closed_at >= deadline)
