SELECT sum(PaymentValue::DECIMAL(28, 6))::DOUBLE AS total_revenue FROM fact
