WITH poor AS (SELECT id FROM suppliers WHERE rating < 2),
lost_dishes AS (FROM dishes WHERE supplier_id IN (FROM poor)),
lost_commodities AS (FROM commodities WHERE supplier_id IN (FROM poor)),
naming_items AS (
    SELECT 'orders_composition' AS table_name, id, dish_id, commodity_id FROM orders_composition
    UNION ALL
    SELECT 'discount_to_targets', unnest(targets, recursive := true) FROM discounts
)
SELECT 'suppliers' AS table_name, id FROM poor
UNION ALL SELECT 'dishes', id FROM lost_dishes
UNION ALL SELECT 'commodities', id FROM lost_commodities
UNION ALL SELECT 'categories_to_targets', unnest(categories).link_id FROM lost_dishes
UNION ALL SELECT 'categories_to_targets', unnest(categories).link_id FROM lost_commodities
UNION ALL
SELECT table_name, id
FROM naming_items
WHERE dish_id IN (SELECT id FROM lost_dishes) OR commodity_id IN (SELECT id FROM lost_commodities)
