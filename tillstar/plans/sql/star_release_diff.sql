WITH candidate AS (
    SELECT DISTINCT * EXCLUDE (origin) FROM facts_by_origin
    WHERE origin = 'feed' OR OrderID NOT IN (SELECT order_id FROM order_updates)
),
changed AS (
    SELECT OrderID FROM (FROM fact EXCEPT ALL FROM candidate)
    UNION SELECT OrderID FROM (FROM candidate EXCEPT ALL FROM fact)
),
cells AS (
    SELECT DISTINCT *
    FROM (SELECT 'before' AS side, COLUMNS(*)::VARCHAR FROM fact
          UNION ALL SELECT 'after', COLUMNS(*)::VARCHAR FROM candidate)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (side, OrderID))))
),
differing AS (
    SELECT OrderID, list_sort(list(DISTINCT column_name)) AS column_names
    FROM (SELECT OrderID, column_name FROM cells GROUP BY OrderID, column_name, cell HAVING count(*) = 1)
    GROUP BY OrderID
),
proposed AS (
    SELECT OrderID, count(*) AS rows_after,
           count(*) FILTER (UserID NOT IN (SELECT user_id FROM users_d)
                            OR ProductID NOT IN (SELECT product_id FROM products_d)
                            OR SellerID NOT IN (SELECT seller_id FROM sellers_d)) AS bad_rows
    FROM candidate GROUP BY OrderID
),
verdict AS (SELECT sum(bad_rows) = 0 AS published FROM proposed)
SELECT OrderID, coalesce(n, 0) AS rows_before, rows_after,
       if(n IS NULL, [], coalesce(column_names, [])) AS changed_columns, bad_rows, published,
       if(published, rows_after, rows_before) AS visible_rows
FROM changed JOIN proposed USING (OrderID)
LEFT JOIN (SELECT OrderID, count(*) AS n FROM fact GROUP BY OrderID) USING (OrderID)
LEFT JOIN differing USING (OrderID), verdict
