SELECT strftime(clock, '%H:%M:%S') AS "Time", TimeKey, hour(clock)::INT AS "Hour", minute(clock)::INT AS "Minute",
       0 AS "Second", strftime(clock, '%p') AS AM_PM,
       CASE WHEN hour(clock) < 6 THEN 'Night' WHEN hour(clock) < 12 THEN 'Morning'
            WHEN hour(clock) < 18 THEN 'Afternoon' ELSE 'Evening' END AS TimeOfDay,
       (SELECT count(DISTINCT order_id) FROM order_dataset
        WHERE strftime(order_date, '%H%M') = strftime(clock, '%H%M')) AS Orders
FROM times_d
