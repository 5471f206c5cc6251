WITH patronage AS (
    SELECT DISTINCT user_id, supplier_id
    FROM orders_composition
    JOIN dishes ON dishes.id = dish_id
    JOIN delivery_orders ON delivery_orders.id = order_id
)
FROM users
JOIN (SELECT user_id AS id, count(*) AS supplier_count FROM patronage GROUP BY 1) USING (id)
WHERE supplier_count = 1
