SELECT strftime(delivered_date, '%Y-%m') AS year_month, seller_state AS SellerState, user_state AS UserState,
       count(DISTINCT order_id) AS deliveries, count(DISTINCT order_id) FILTER (days_late > 0) AS delayed,
       greatest(max(days_late), 0)::INT AS max_delay_days
FROM sold_units JOIN sellers_d USING (seller_id) JOIN users_d ON user_id = user_name
WHERE days_late IS NOT NULL GROUP BY ALL
