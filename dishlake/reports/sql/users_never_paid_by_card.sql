WITH payers AS (
    SELECT user_id
    FROM delivery_orders
    WHERE payment_id IN (SELECT id FROM payments WHERE card_id IS NOT NULL)
)
FROM users ANTI JOIN payers ON user_id = id
