WITH starts AS (
    SELECT user_name, date_trunc('month', min(order_date)) AS began
    FROM order_dataset WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT strftime(began, '%Y-%m') AS cohort, date_diff('month', began, order_date)::INT AS months_since,
       count(DISTINCT user_name) AS active_buyers, cohort_size, active_buyers / cohort_size AS retention
FROM order_dataset JOIN (SELECT *, count(*) OVER (PARTITION BY began) AS cohort_size FROM starts) USING (user_name)
WHERE order_date IS NOT NULL GROUP BY cohort, months_since, cohort_size
