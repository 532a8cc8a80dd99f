SELECT state, (row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, product_id))::INT AS position,
       product_id, category, count(*) AS units, sum(amount)::DOUBLE AS revenue
FROM sold_units GROUP BY state, product_id, category QUALIFY position <= 5
