WITH marked AS (
    SELECT *, row_number() OVER steps = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER steps AS starts
    FROM (SELECT DISTINCT * FROM order_updates)
    WINDOW steps AS (PARTITION BY order_id ORDER BY updated_at, update_id)
),
periods AS (
    SELECT order_id, version, order_status, min(updated_at) AS valid_from, count(*) AS updates
    FROM (SELECT *, (sum(starts::INT) OVER (PARTITION BY order_id ORDER BY updated_at, update_id))::INT AS version
          FROM marked)
    GROUP BY ALL
)
SELECT order_id, version, order_status, valid_from,
       lead(valid_from) OVER (PARTITION BY order_id ORDER BY version) AS valid_to,
       version = max(version) OVER (PARTITION BY order_id) AS is_current, updates
FROM periods
