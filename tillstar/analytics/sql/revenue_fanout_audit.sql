SELECT strftime(order_date, '%Y-%m') AS year_month, count(DISTINCT OrderID) AS orders, count(*) AS fact_rows,
       coalesce(sum(PaymentValue::DECIMAL(28, 6)) FILTER (copy = 1), 0)::DOUBLE AS paid_revenue,
       coalesce(sum(PaymentValue::DECIMAL(28, 6)), 0)::DOUBLE AS fact_revenue,
       fact_revenue / nullif(paid_revenue, 0) AS inflation
FROM (SELECT *, row_number() OVER (PARTITION BY OrderID) AS copy FROM fact)
JOIN unique_orders ON order_id = OrderID
GROUP BY year_month
