SELECT row_id, f.order_id, feedback_score, update_id, order_status
FROM feedback_dataset f
LEFT JOIN order_updates u ON u.order_id = f.order_id AND updated_at <= feedback_answer_date
WHERE f.order_id IN (SELECT order_id FROM order_updates)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY updated_at DESC, update_id DESC) = 1
