SELECT * FROM users_d AS dimension (UserID, UserZIPCode, UserCity, UserState)
