SELECT true AS is_dish, id AS item_id, supplier_id, cost, rating, categories FROM dishes
UNION ALL
SELECT false, id, supplier_id, cost, rating, categories FROM commodities
