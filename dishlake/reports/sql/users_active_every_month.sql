FROM users
WHERE id IN (
    SELECT user_id
    FROM delivery_orders
    WHERE year(ordered_at) = 2024
    GROUP BY user_id
    HAVING count(DISTINCT month(ordered_at)) = 12
)
