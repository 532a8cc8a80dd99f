WITH bills AS (
    SELECT order_id, sum(round(coalesce(price, 0)::VARCHAR::DECIMAL(30, 10) * 100)
                         + round(coalesce(shipping_cost, 0)::VARCHAR::DECIMAL(30, 10) * 100))::BIGINT AS billed
    FROM order_item_dataset GROUP BY ALL
),
receipts AS (
    SELECT order_id, sum(round(coalesce(payment_value, 0)::VARCHAR::DECIMAL(30, 10) * 100))::BIGINT AS paid
    FROM payment_dataset GROUP BY ALL
)
SELECT order_id, coalesce(billed, 0) AS billed_cents, coalesce(paid, 0) AS paid_cents,
       paid_cents - billed_cents AS difference_cents,
       CASE WHEN paid IS NULL THEN 'no_payment' WHEN billed IS NULL THEN 'no_items'
            ELSE ['underpaid', 'balanced', 'overpaid'][2 + sign(difference_cents)] END AS outcome
FROM bills FULL JOIN receipts USING (order_id)
