WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_category AS category
    FROM order_item_dataset JOIN products_d USING (product_id) WHERE product_category != ''
),
total AS (SELECT count(DISTINCT order_id) AS n FROM members),
occurrences (order_id, categories) AS (
    SELECT DISTINCT order_id, []::VARCHAR[] FROM members
    UNION ALL
    SELECT order_id, list_append(categories, category)
    FROM occurrences JOIN members USING (order_id) WHERE category > coalesce(categories[-1], '')
    QUALIFY count(*) OVER (PARTITION BY categories, category) >= greatest(3, 0.001 * (SELECT n FROM total))
)
SELECT categories, len(categories)::INT AS set_size, count(*) AS baskets, count(*) / (SELECT n FROM total) AS support
FROM occurrences WHERE len(categories) > 0 GROUP BY categories
