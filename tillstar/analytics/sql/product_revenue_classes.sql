SELECT product_id, revenue_cents, position, cumulative_cents,
       CASE WHEN cumulative_cents - revenue_cents < 0.80 * total THEN 'A'
            WHEN cumulative_cents - revenue_cents < 0.95 * total THEN 'B' ELSE 'C' END AS revenue_class
FROM (SELECT *, row_number() OVER ranking AS position, (sum(revenue_cents) OVER ranking)::BIGINT AS cumulative_cents,
             (sum(revenue_cents) OVER ())::BIGINT AS total
      FROM (SELECT product_id, sum(round(coalesce(price, 0)::VARCHAR::DECIMAL(30, 10) * 100))::BIGINT AS revenue_cents
            FROM order_item_dataset GROUP BY ALL)
      WINDOW ranking AS (ORDER BY revenue_cents DESC, product_id))
