SELECT DISTINCT * FROM (
    SELECT order_id,
           unnest([
               if(order_date IS NULL, 'no_order_date', NULL),
               if(estimated_time_delivery IS NULL, 'no_estimate', NULL),
               if(order_status ILIKE 'delivered' AND delivered_date IS NULL, 'no_delivery_date', NULL),
               if(order_approved_date < order_date, 'approved_before_order', NULL),
               if(pickup_date < order_approved_date, 'pickup_before_approval', NULL),
               if(delivered_date < pickup_date, 'delivered_before_pickup', NULL),
               if(list_min(moments) < '2016-04-09' OR list_max(moments) >= '2018-10-18', 'outside_calendar', NULL)
           ]) AS rule,
           order_status
    FROM (SELECT *, [order_date, order_approved_date, pickup_date, delivered_date, estimated_time_delivery] AS moments
          FROM order_dataset)
)
WHERE rule IS NOT NULL
