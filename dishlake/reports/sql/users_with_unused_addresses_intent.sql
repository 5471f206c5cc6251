WITH used AS (
    SELECT user_id, address FROM user_addresses
    INTERSECT
    SELECT user_id, target_address FROM delivery_orders
)
FROM users WHERE id IN (SELECT user_id FROM user_addresses EXCEPT SELECT user_id FROM used)
