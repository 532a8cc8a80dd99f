WITH waits AS (
    SELECT DISTINCT seller_id, order_id, order_date, pickup_date FROM sold_units WHERE pickup_date > order_date
),
backlogs AS (
    SELECT w.seller_id, w.order_id, w.order_date, count(*) AS waiting
    FROM waits w JOIN waits other
      ON other.seller_id = w.seller_id AND other.order_date <= w.order_date AND w.order_date < other.pickup_date
    GROUP BY ALL
)
SELECT seller_id, count(*) AS orders, max(waiting) AS peak_waiting,
       first(order_date ORDER BY waiting DESC, order_date) AS peak_at
FROM backlogs GROUP BY seller_id
