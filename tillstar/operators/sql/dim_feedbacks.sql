SELECT * EXCLUDE (order_id)
FROM feedback_d AS dimension (FeedbackID, order_id, FeedbackScore, FeedbackFormSentDate, FeedbackAnswerDate)
