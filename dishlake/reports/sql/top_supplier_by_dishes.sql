WITH ordered AS (
    SELECT supplier_id AS id, count(*) AS total_dishes_ordered
    FROM orders_composition JOIN dishes ON dishes.id = dish_id
    GROUP BY supplier_id
)
SELECT * REPLACE (rating::DOUBLE AS rating)
FROM suppliers JOIN ordered USING (id)
ORDER BY total_dishes_ordered DESC, id
LIMIT 1
