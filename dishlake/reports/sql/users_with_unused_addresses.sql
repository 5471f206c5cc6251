WITH unused AS (
    SELECT user_id, address FROM user_addresses
    EXCEPT
    SELECT user_id, target_address FROM delivery_orders
)
FROM users WHERE id IN (SELECT user_id FROM unused)
