SELECT FeedbackScore, avg(DeliveryDelayDays) AS AvgDeliveryDelayDays FROM wide_fact
WHERE FeedbackID IS NOT NULL GROUP BY ALL HAVING count(DeliveryDelayDays) > 0 ORDER BY FeedbackScore
