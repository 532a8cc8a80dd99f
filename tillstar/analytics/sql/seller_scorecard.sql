WITH scores AS (
    SELECT seller_id, avg(feedback_score) AS mean_score
    FROM (SELECT DISTINCT seller_id, order_id FROM sold_units) JOIN feedback_dataset USING (order_id) GROUP BY ALL
)
SELECT seller_id, count(order_id) AS units, coalesce(sum(amount), 0)::DOUBLE AS revenue,
       count(*) FILTER (pickup_date > pickup_limit_date) AS late_pickup_units, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (days_late > 0) AS delayed_orders, mean_score
FROM seller_dataset LEFT JOIN sold_units USING (seller_id) LEFT JOIN scores USING (seller_id)
GROUP BY seller_id, mean_score
