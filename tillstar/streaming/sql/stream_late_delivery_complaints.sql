SELECT row_id, order_id, user_name, feedback_score, days_late::INT AS delay_days, feedback_answer_date
FROM feedback_dataset JOIN unique_orders USING (order_id)
WHERE feedback_score IN (1, 2) AND days_late > 0 AND abs(epoch(feedback_answer_date - delivered_date)) <= 14 * 86400
