WITH sales AS (
    SELECT order_id, cost FROM orders_composition JOIN dishes ON dishes.id = dish_id
    UNION ALL
    SELECT order_id, cost FROM orders_composition JOIN commodities ON commodities.id = commodity_id
),
winner AS (
    SELECT user_id AS id, coalesce(sum(cost), 0)::BIGINT AS total_spent
    FROM delivery_orders LEFT JOIN sales ON order_id = delivery_orders.id
    GROUP BY user_id
    ORDER BY total_spent DESC, user_id NULLS LAST
    LIMIT 1
)
FROM users JOIN winner USING (id)
