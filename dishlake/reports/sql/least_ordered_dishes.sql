SELECT id, supplier_id, name, cost, hex(image) AS image_hex, ingredients, weight, calories,
       allergens, rating::DOUBLE AS rating, coalesce(units, 0) AS order_count
FROM dishes
LEFT JOIN (SELECT dish_id, count(*) AS units FROM orders_composition GROUP BY 1) ON dish_id = id
QUALIFY order_count = min(order_count) OVER ()
