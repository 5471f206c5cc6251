SELECT id, supplier_id, name, cost, hex(image) AS image_hex, ingredients, weight, calories,
       allergens, rating::DOUBLE AS rating
FROM dishes
WHERE contains(ingredients, 'Smoked paprika')
