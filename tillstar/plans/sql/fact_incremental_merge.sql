WITH accepted AS (
    SELECT order_id FROM order_updates
    EXCEPT
    SELECT OrderID FROM facts_by_origin
    WHERE origin = 'feed'
      AND (UserID NOT IN (SELECT user_name FROM user_dataset)
           OR ProductID NOT IN (SELECT product_id FROM products_dataset)
           OR SellerID NOT IN (SELECT seller_id FROM seller_dataset))
)
SELECT * EXCLUDE (origin) FROM facts_by_origin WHERE (origin = 'feed') = (OrderID IN (SELECT order_id FROM accepted))
