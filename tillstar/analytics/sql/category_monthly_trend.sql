WITH dated AS (
    SELECT *, strftime(calendar_day, '%Y-%m') AS year_month
    FROM sold_units JOIN date_d ON calendar_day = order_date::DATE
),
monthly AS (
    SELECT category, year_month, count(order_id) AS units, coalesce(sum(amount), 0)::DOUBLE AS revenue
    FROM (SELECT category, unnest((SELECT list(DISTINCT strftime(calendar_day, '%Y-%m')) FROM date_d)) AS year_month
          FROM (SELECT DISTINCT category FROM dated))
    LEFT JOIN dated USING (category, year_month) GROUP BY ALL
)
SELECT *, (units - lag(units) OVER months) / nullif(lag(units) OVER months, 0) AS growth,
       avg(units) OVER (months ROWS 2 PRECEDING) AS moving_units
FROM monthly WINDOW months AS (PARTITION BY category ORDER BY year_month)
