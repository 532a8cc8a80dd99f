WITH RECURSIVE members AS (SELECT DISTINCT order_id, product_id FROM order_item_dataset),
edges AS MATERIALIZED (
    SELECT a.product_id AS source, b.product_id AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS part
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id != b.product_id
    GROUP BY source, target
),
scores (iteration, product_id, neighbours, score) AS (
    SELECT 0, source, count(*), 1::DOUBLE FROM edges GROUP BY source
    UNION ALL
    SELECT iteration + 1, target, count(*), 0.15 + 0.85 * sum(score * part)
    FROM scores JOIN edges ON source = product_id WHERE iteration < 20 GROUP BY iteration, target
)
SELECT product_id, neighbours, score FROM scores WHERE iteration = 20
