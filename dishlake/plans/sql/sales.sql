WITH items AS (
    -- include items
),
named AS (
    SELECT order_id, true AS is_dish, dish_id AS item_id FROM orders_composition
    UNION ALL
    SELECT order_id, false, commodity_id FROM orders_composition
)
SELECT order_id, user_id, ordered_at, discount_id, items.*
FROM named
JOIN items USING (is_dish, item_id)
JOIN delivery_orders ON id = order_id
