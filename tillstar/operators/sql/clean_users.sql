SELECT * FROM users_d
