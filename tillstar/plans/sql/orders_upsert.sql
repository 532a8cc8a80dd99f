SELECT * EXCLUDE (update_id, updated_at, received_at),
       if(order_id IN (SELECT order_id FROM order_dataset), 'updated', 'inserted') AS action, update_id
FROM latest_updates
UNION ALL
SELECT DISTINCT *, 'kept', NULL FROM order_dataset ANTI JOIN order_updates USING (order_id)
