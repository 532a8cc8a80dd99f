SELECT * FROM sellers_d
