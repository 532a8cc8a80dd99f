WITH buyers AS (
    SELECT user_name, ((SELECT max(order_date)::DATE FROM order_dataset) - max(order_date)::DATE)::INT AS recency_days,
           count(DISTINCT order_id) AS orders,
           sum(round(coalesce(payment_value, 0)::VARCHAR::DECIMAL(30, 10) * 100))::BIGINT AS spend_cents
    FROM unique_orders LEFT JOIN payment_dataset USING (order_id) WHERE order_date IS NOT NULL GROUP BY user_name
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
