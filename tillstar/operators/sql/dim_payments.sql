SELECT PaymentID, PaymentValue, PaymentInstallments, PaymentSequential, PaymentType
FROM payment_d AS dimension (PaymentID, PaymentSequential, PaymentInstallments, PaymentType, PaymentValue)
