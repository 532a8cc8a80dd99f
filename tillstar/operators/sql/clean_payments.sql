SELECT * FROM payment_d
