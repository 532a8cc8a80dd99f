SELECT strftime(order_date, '%Y-%m') AS year_month, count(*) AS placed, count(approval) AS approved,
       count(pickup) AS picked_up, count(pickup + delivery) AS delivered,
       avg(approval) FILTER (approval >= 0) AS approval_hours,
       avg(pickup) FILTER (pickup >= 0) AS pickup_hours,
       avg(delivery) FILTER (delivery >= 0 AND pickup IS NOT NULL) AS delivery_hours
FROM (SELECT order_date, epoch(order_approved_date - order_date) / 3600 AS approval,
             epoch(pickup_date - order_approved_date) / 3600 AS pickup,
             epoch(delivered_date - pickup_date) / 3600 AS delivery
      FROM unique_orders WHERE order_date IS NOT NULL)
GROUP BY year_month
