SELECT quarter, state, category, count(*) AS units, count(DISTINCT order_id) AS orders, sum(amount)::DOUBLE AS revenue
FROM (SELECT *, coalesce(year(order_date) || '-Q' || quarter(order_date), '') AS quarter FROM sold_units)
GROUP BY CUBE (quarter, state, category) HAVING units > 0
