WITH counted AS (
    SELECT *, (
        SELECT count(*)
        FROM delivery_orders
        WHERE user_id = users.id AND ordered_at >= TIMESTAMP '2024-11-30'
    ) AS orders_last_month
    FROM users
)
SELECT *, if(orders_last_month < 2, 'rare', if(orders_last_month <= 5, 'average', 'active'))
              AS user_category
FROM counted
