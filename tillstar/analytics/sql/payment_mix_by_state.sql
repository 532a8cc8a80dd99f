SELECT state, type_name AS payment_type, count(*) AS payments, sum(paid)::DOUBLE AS amount,
       amount / nullif(sum(sum(paid)) OVER (PARTITION BY state), 0)::DOUBLE AS amount_share,
       avg(payment_installments) AS mean_installments
FROM (SELECT *, coalesce(payment_value, 0)::DECIMAL(28, 6) AS paid
      FROM typed_payments JOIN unique_orders USING (order_id))
GROUP BY state, type_name
