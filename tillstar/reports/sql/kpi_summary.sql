SELECT count(DISTINCT OrderID) AS total_orders,
       coalesce(sum(PaymentValue::DECIMAL(28, 6))::DOUBLE, 0) AS total_revenue,
       coalesce(avg(Quantity), 0) AS average_installments,
       count(DISTINCT OrderID) FILTER (DeliveryDelayCheck = 'TRUE') AS delayed_orders_count,
       printf('%.2fK', total_orders / 1000) AS orders_label,
       printf('$%.2fB', total_revenue / 1e9) AS revenue_label,
       printf('%.2f', average_installments) AS installments_label
FROM fact
