SELECT sum(Quantity) / count(Quantity) AS average_installments FROM fact
