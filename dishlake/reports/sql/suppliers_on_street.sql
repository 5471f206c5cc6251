SELECT * REPLACE (rating::DOUBLE AS rating)
FROM suppliers
WHERE contains(address, 'Quillow Street')
