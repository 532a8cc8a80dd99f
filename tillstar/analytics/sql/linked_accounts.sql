WITH RECURSIVE signatures AS (
    SELECT DISTINCT feedback_id, user_name FROM feedback_dataset JOIN order_dataset USING (order_id)
),
links AS (
    SELECT DISTINCT x.user_name AS a, y.user_name AS b
    FROM signatures x JOIN signatures y USING (feedback_id) WHERE x.user_name != y.user_name
),
reach (account, reached) AS (SELECT a, a FROM links UNION SELECT account, b FROM reach JOIN links ON a = reached)
SELECT account AS user_name, min(reached) AS group_id, count(DISTINCT reached) AS group_size FROM reach GROUP BY account
