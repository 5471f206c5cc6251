WITH prices AS (
    SELECT order_id,
           coalesce((SELECT cost FROM dishes WHERE dishes.id = dish_id), 0)
           + coalesce((SELECT cost FROM commodities WHERE commodities.id = commodity_id), 0)
               AS price
    FROM orders_composition
),
spend AS (
    SELECT user_id AS id, sum(price)::BIGINT AS total_spent
    FROM prices JOIN delivery_orders ON delivery_orders.id = order_id
    GROUP BY user_id
)
FROM users JOIN spend USING (id)
ORDER BY total_spent DESC, id
LIMIT 3
