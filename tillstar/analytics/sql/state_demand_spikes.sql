WITH daily AS (
    SELECT state, order_date::DATE AS order_day, count(*) AS orders
    FROM unique_orders WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT d.state, d.order_day, d.orders, coalesce(sum(e.orders), 0) / 28 AS baseline,
       d.orders / nullif(baseline, 0) AS surge
FROM daily d LEFT JOIN daily e ON e.state = d.state AND d.order_day - e.order_day BETWEEN 1 AND 28
GROUP BY d.state, d.order_day, d.orders
