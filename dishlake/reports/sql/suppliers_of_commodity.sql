SELECT * REPLACE (rating::DOUBLE AS rating)
FROM suppliers
WHERE id IN (SELECT supplier_id FROM commodities WHERE name = 'Oat Drink 3.5%')
