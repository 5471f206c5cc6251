WITH buyers AS (
    SELECT user_id
    FROM delivery_orders
    WHERE id IN (SELECT order_id FROM orders_composition WHERE dish_id IN (SELECT id FROM dishes))
)
FROM users ANTI JOIN buyers ON user_id = id
