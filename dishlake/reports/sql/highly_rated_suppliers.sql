WITH menus AS (
    SELECT supplier_id, sum((rating * 100)::BIGINT) AS hundredths, count(*) AS dish_count
    FROM dishes
    GROUP BY supplier_id
)
SELECT suppliers.* REPLACE (rating::DOUBLE AS rating),
       hundredths / (100 * dish_count) AS avg_dish_rating, dish_count
FROM menus JOIN suppliers ON id = supplier_id
WHERE dish_count > 5 AND hundredths > 450 * dish_count
