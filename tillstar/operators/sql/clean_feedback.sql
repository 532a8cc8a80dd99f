SELECT * FROM feedback_d
