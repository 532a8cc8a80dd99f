-- The warehouse's tables, stated as common table expressions over the input tables.
WITH raw_texts AS (
    SELECT unnest([coalesce(customer_city, ''), coalesce(customer_state, '')]) AS raw FROM user_dataset
    UNION SELECT unnest([coalesce(seller_city, ''), coalesce(seller_state, '')]) FROM seller_dataset
    UNION SELECT replace(coalesce(product_category, ''), '_', ' ') FROM products_dataset
    UNION SELECT replace(coalesce(payment_type, ''), '_', ' ') FROM payment_dataset
),
titles AS (
    SELECT raw,
           coalesce(array_to_string(
               [upper(run[1]) || lower(run[2:])
                FOR run IN regexp_extract_all(raw, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')], ''), '') AS title
    FROM raw_texts
),
typed_payments AS (
    SELECT p.*, title AS type_name
    FROM payment_dataset p JOIN titles ON raw = replace(coalesce(payment_type, ''), '_', ' ')
),
payment_d AS (
    SELECT order_id AS payment_id,
           array_to_string(list_sort(list(coalesce(payment_sequential, 0))), ', ') AS payment_sequential,
           array_to_string(list_sort(list(coalesce(payment_installments, 0))), ', ') AS payment_installments,
           string_agg(type_name, ', ' ORDER BY type_name) AS payment_type,
           sum(coalesce(payment_value, 0)::DECIMAL(28, 6))::DOUBLE AS payment_value
    FROM typed_payments GROUP BY order_id
),
feedback_d AS (
    SELECT (row_number() OVER (PARTITION BY f.feedback_id ORDER BY row_id) - 1) || '_' || f.feedback_id AS feedback_id,
           order_id, coalesce(f.feedback_score, 0) AS feedback_score, feedback_form_sent_date, feedback_answer_date
    FROM feedback_dataset f
),
products_d AS (
    SELECT product_id, title AS product_category,
           coalesce(product_name_lenght, 0) AS product_name_lenght,
           coalesce(product_description_lenght, 0) AS product_description_lenght,
           coalesce(product_photos_qty, 0) AS product_photos_qty,
           coalesce(product_weight_g, 0) AS product_weight_g,
           coalesce(product_length_cm, 0) AS product_length_cm,
           coalesce(product_height_cm, 0) AS product_height_cm,
           coalesce(product_width_cm, 0) AS product_width_cm
    FROM products_dataset JOIN titles ON raw = replace(coalesce(product_category, ''), '_', ' ')
),
sellers_d AS (
    SELECT seller_id, coalesce(seller_zip_code, 0)::VARCHAR AS seller_zip_code,
           city.title AS seller_city, state.title AS seller_state
    FROM seller_dataset s
    JOIN titles city ON city.raw = coalesce(s.seller_city, '')
    JOIN titles state ON state.raw = coalesce(s.seller_state, '')
),
addresses AS (
    SELECT row_id, user_name, coalesce(customer_zip_code, 0)::VARCHAR AS zip, c.title AS city, s.title AS state
    FROM user_dataset
    JOIN titles c ON c.raw = coalesce(customer_city, '')
    JOIN titles s ON s.raw = coalesce(customer_state, '')
),
users_d AS (
    SELECT user_name AS user_id,
           string_agg(zip, ', ' ORDER BY row_id) FILTER (new_zip) AS user_zip_code,
           string_agg(city, ', ' ORDER BY row_id) FILTER (new_city) AS user_city,
           string_agg(state, ', ' ORDER BY row_id) FILTER (new_state) AS user_state
    FROM (SELECT *,
                 row_id = min(row_id) OVER (PARTITION BY user_name, zip) AS new_zip,
                 row_id = min(row_id) OVER (PARTITION BY user_name, city) AS new_city,
                 row_id = min(row_id) OVER (PARTITION BY user_name, state) AS new_state
          FROM addresses)
    GROUP BY user_name
),
order_item_d AS (
    SELECT order_id,
           array_to_string(list_sort(list(coalesce(order_item_id, 0))), ', ') AS order_item_id,
           sum(coalesce(price, 0)::DECIMAL(28, 6))::DOUBLE AS price,
           sum(coalesce(shipping_cost, 0)::DECIMAL(28, 6))::DOUBLE AS shipping_cost,
           product_id, seller_id, count(*) AS quantity
    FROM order_item_dataset GROUP BY order_id, product_id, seller_id
),
orders_d AS (
    SELECT order_id, user_name AS user_id, coalesce(order_status, '') AS order_status, order_date,
           order_approved_date, pickup_date, delivered_date, estimated_time_delivery, feedback_id
    FROM order_dataset LEFT JOIN feedback_d USING (order_id)
),
date_d AS (
    SELECT d::DATE AS calendar_day, strftime(d, '%Y%m%d')::BIGINT AS DateKey
    FROM generate_series(DATE '2016-04-09', DATE '2018-10-17', INTERVAL 1 DAY) days(d)
),
times_d AS (
    SELECT t AS clock, strftime(t, '%H%M00')::BIGINT AS TimeKey
    FROM range(TIMESTAMP '2000-01-01', TIMESTAMP '2000-01-02', INTERVAL 1 MINUTE) minutes(t)
),
latest_updates AS (
    SELECT * FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
),
-- Fact rows for the extracted orders and, apart from them, for the latest state of the orders in the feed.
facts_by_origin AS (
    SELECT origin,
           o.order_id AS OrderID, o.user_name AS UserID, i.product_id AS ProductID, i.seller_id AS SellerID,
           p.payment_id AS PaymentID, f.feedback_id AS FeedbackID,
           (SELECT DateKey FROM date_d WHERE calendar_day = order_date::DATE) AS OrderDateKey,
           strftime(order_date, '%H%M00')::BIGINT AS OrderTimeKey,
           p.payment_value AS PaymentValue, u.user_state AS UserState,
           (SELECT DateKey FROM date_d WHERE calendar_day = delivered_date::DATE) AS DeliveredDateKey,
           strftime(delivered_date, '%H%M00')::BIGINT AS DeliveredTimeKey,
           if(delay > 0, 'TRUE', 'FALSE') AS DeliveryDelayCheck, delay AS DeliveryDelayDays,
           (SELECT DateKey FROM date_d WHERE calendar_day = estimated_time_delivery::DATE) AS EstimatedDeliveryDateKey,
           strftime(estimated_time_delivery, '%H%M00')::BIGINT AS EstimatedDeliveryTimeKey,
           (SELECT DateKey FROM date_d WHERE calendar_day = order_approved_date::DATE) AS OrderApprovedDateKey,
           strftime(order_approved_date, '%H%M00')::BIGINT AS OrderApprovedTimeKey,
           coalesce(order_status, '') AS OrderStatus,
           (SELECT DateKey FROM date_d WHERE calendar_day = pickup_date::DATE) AS PickupDateKey,
           strftime(pickup_date, '%H%M00')::BIGINT AS PickupTimeKey,
           i.quantity::INT AS Quantity, (delivered_date::DATE - pickup_date::DATE)::INT AS ShippingDays
    FROM (SELECT *,
                 CASE WHEN delivered_date::DATE IN (SELECT calendar_day FROM date_d)
                       AND estimated_time_delivery::DATE IN (SELECT calendar_day FROM date_d)
                      THEN greatest(delivered_date::DATE - estimated_time_delivery::DATE, 0)::INT END AS delay
          FROM (SELECT 'extract' AS origin, * FROM order_dataset
                UNION ALL BY NAME SELECT 'feed' AS origin, * FROM latest_updates)) o
    LEFT JOIN feedback_d f ON f.order_id = o.order_id
    LEFT JOIN order_item_d i ON i.order_id = o.order_id
    LEFT JOIN payment_d p ON p.payment_id = o.order_id
    LEFT JOIN users_d u ON u.user_id = o.user_name
),
fact AS (SELECT * EXCLUDE (origin) FROM facts_by_origin WHERE origin = 'extract'),
-- The fact with the attributes that reports group by, null where a dimension has no such row.
wide_fact AS (
    SELECT fact.*,
           CASE WHEN payment_type IN ('Credit Card', 'Blipay', 'Voucher') THEN payment_type
                WHEN payment_type IS NOT NULL THEN 'Others' END AS PaymentMethod,
           feedback_score AS FeedbackScore, product_category AS ProductCategory, seller_state AS SellerState,
           strftime(calendar_day, '%Y-%m') AS YearMonth,
           ['Winter', 'Spring', 'Summer', 'Fall'][month(calendar_day) % 12 // 3 + 1] AS Season
    FROM fact
    LEFT JOIN payment_d ON payment_id = PaymentID
    LEFT JOIN feedback_d ON feedback_id = FeedbackID
    LEFT JOIN products_d ON product_id = ProductID
    LEFT JOIN sellers_d ON seller_id = SellerID
    LEFT JOIN date_d ON DateKey = OrderDateKey
),
-- Each order once, with its buyer's first state as written and in title case.
unique_orders AS (
    SELECT o.*, delivered_date::DATE - estimated_time_delivery::DATE AS days_late,
           customer_state, coalesce(title, '') AS state
    FROM (SELECT DISTINCT * FROM order_dataset) o
    LEFT JOIN (SELECT * FROM user_dataset QUALIFY row_id = min(row_id) OVER (PARTITION BY user_name)) USING (user_name)
    LEFT JOIN titles ON raw = customer_state
),
-- Each item row of a known order.
sold_units AS (
    SELECT o.*, i.* EXCLUDE (order_id), coalesce(price, 0)::DECIMAL(28, 6) AS amount,
           coalesce(product_category, '') AS category
    FROM order_item_dataset i JOIN unique_orders o ON o.order_id = i.order_id
    LEFT JOIN products_d p ON p.product_id = i.product_id
),
-- Each cell of the order export, with what it parses as.
export_cells AS (
    SELECT row_id, column_name, cell,
           CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(bare AS DOUBLE)) THEN try_cast(bare AS DOUBLE) END AS number,
           CASE WHEN regexp_full_match(bare, '[+-]?\d+') THEN try_cast(bare AS BIGINT)
                ELSE try_cast(trunc(number) AS BIGINT) END AS whole,
           CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?|[A-Z][a-z]{2} \d\d?, \d{4}')
                THEN try_strptime(bare, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', '%b %d, %Y'])
           END AS moment
    FROM (SELECT *, trim(cell, ' ') AS bare
          FROM order_export UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id)))))
),
-- Each element of each successful reply whose body is a JSON array, if it is an object.
reply_records AS (
    SELECT response_id, endpoint, (place - 1)::INT AS record_no, record
    FROM (SELECT response_id, endpoint, unnest(elements) AS record, generate_subscripts(elements, 1) AS place
          FROM (SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS elements
                FROM api_responses WHERE http_status < 400))
    WHERE json_type(record) = 'OBJECT'
)
