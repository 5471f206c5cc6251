SELECT id, supplier_id, name, cost, hex(image) AS image_hex, ingredients, weight,
       rating::DOUBLE AS rating
FROM commodities
WHERE supplier_id = 1
