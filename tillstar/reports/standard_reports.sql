-- The twelve standard reports in Spark SQL, for the tables of a published star.
-- Unless a report says "distinct", it counts fact rows: an order once per product-seller pair and feedback row.

-- name: total_orders
-- Distinct orders.
SELECT count(DISTINCT OrderID) AS total_orders FROM fact_order_items;

-- name: total_revenue
-- An order's payment is repeated on each of its rows, and counted as often.
SELECT sum(PaymentValue) AS total_revenue FROM fact_order_items;

-- name: average_installments
-- Despite its name, the mean quantity.
SELECT avg(Quantity) AS average_installments FROM fact_order_items;

-- name: delayed_orders
-- Distinct orders delivered after the promised day.
SELECT count(DISTINCT OrderID) AS delayed_orders_count FROM fact_order_items WHERE DeliveryDelayDays > 0;

-- name: payment_distribution
-- An order paid in several parts has a list of types, and so falls under Others.
SELECT if(PaymentType IN ('Credit Card', 'Blipay', 'Voucher'), PaymentType, 'Others') AS PaymentMethod,
       count(*) AS Count
FROM fact_order_items JOIN dim_payments USING (PaymentID)
GROUP BY ALL;

-- name: orders_by_month
-- Rows are counted per day first, so that only one row per day meets the calendar.
WITH daily AS (SELECT OrderDateKey AS DateKey, count(*) AS fact_rows FROM fact_order_items GROUP BY ALL)
SELECT date_format(Date, 'yyyy-MM') AS YearMonth, sum(fact_rows) AS OrderCount
FROM daily JOIN date_d USING (DateKey)
GROUP BY ALL
ORDER BY YearMonth;

-- name: orders_by_hour
-- A time key is HHmmss. Orders without a time form a null hour.
SELECT int(OrderTimeKey div 10000) AS OrderHour, count(*) AS OrderCount
FROM fact_order_items
GROUP BY ALL
ORDER BY OrderHour;

-- name: orders_by_season
WITH daily AS (SELECT OrderDateKey AS DateKey, count(*) AS fact_rows FROM fact_order_items GROUP BY ALL)
SELECT Season, sum(fact_rows) AS TotalOrders
FROM daily JOIN date_d USING (DateKey)
GROUP BY Season
ORDER BY array_position(array('Spring', 'Summer', 'Fall', 'Winter'), Season);

-- name: delay_by_feedback
-- Punctual deliveries count as a delay of 0; unknown delays do not count.
WITH timed AS (SELECT FeedbackID, DeliveryDelayDays FROM fact_order_items WHERE DeliveryDelayDays IS NOT NULL)
SELECT FeedbackScore, avg(DeliveryDelayDays) AS AvgDeliveryDelayDays
FROM timed JOIN dim_feedbacks USING (FeedbackID)
GROUP BY FeedbackScore
ORDER BY FeedbackScore;

-- name: route_logistics
-- The fact carries the state of every listed buyer, so only the sellers are joined.
WITH routes AS (
    SELECT SellerState,
           UserState,
           count(*) AS TotalOrders,
           count_if(DeliveryDelayDays > 0) AS TotalOrdersDelayed,
           avg(DeliveryDelayDays) AS AverageDeliveryDelay,
           avg(ShippingDays) AS AvgShippingDays
    FROM fact_order_items JOIN dim_sellers USING (SellerID)
    WHERE UserState IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * TotalOrdersDelayed / TotalOrders AS DelayPercentage
FROM routes
WHERE TotalOrders >= 10
ORDER BY TotalOrders DESC, AverageDeliveryDelay DESC;

-- name: payment_by_category
WITH categorised AS (SELECT ProductID, ProductCategory FROM dim_products WHERE ProductCategory != '')
SELECT ProductCategory,
       if(PaymentType IN ('Credit Card', 'Blipay', 'Voucher'), PaymentType, 'Others') AS PaymentMethod,
       count(*) AS TotalOrders
FROM fact_order_items JOIN categorised USING (ProductID) JOIN dim_payments USING (PaymentID)
GROUP BY ALL
ORDER BY ProductCategory, TotalOrders DESC;

-- name: top_states
-- Ties go to the smaller name.
SELECT UserState AS State, count(*) AS PurchaseFrequency
FROM fact_order_items
GROUP BY ALL
ORDER BY PurchaseFrequency DESC, State
LIMIT 20;
