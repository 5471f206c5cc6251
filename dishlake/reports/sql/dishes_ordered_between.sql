WITH period AS (
    SELECT id AS order_id, ordered_at AS order_time, status AS order_status, source_address,
           target_address
    FROM delivery_orders
    WHERE ordered_at >= TIMESTAMP '2024-03-01' AND ordered_at <= TIMESTAMP '2024-03-31'
)
SELECT dishes.id, supplier_id, name, cost, hex(image) AS image_hex, ingredients, weight, calories,
       allergens, rating::DOUBLE AS rating, order_time, order_status, source_address, target_address
FROM period
JOIN orders_composition USING (order_id)
JOIN dishes ON dishes.id = dish_id
