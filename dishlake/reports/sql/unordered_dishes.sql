WITH recent_lines AS (
    SELECT dish_id
    FROM orders_composition
    WHERE order_id IN (SELECT id FROM delivery_orders WHERE ordered_at >= TIMESTAMP '2024-12-24')
)
SELECT id, supplier_id, name, cost, hex(image) AS image_hex, ingredients, weight, calories,
       allergens, rating::DOUBLE AS rating,
       (SELECT count(*) = count(dish_id) FROM recent_lines) AS as_written
FROM dishes ANTI JOIN recent_lines ON dish_id = id
WHERE supplier_id = 1
