WITH counted AS (
    SELECT * REPLACE (rating::DOUBLE AS rating),
           (SELECT count(*) FROM dishes WHERE supplier_id = suppliers.id) AS dish_count
    FROM suppliers
)
SELECT *, if(dish_count < 5, 'low', if(dish_count > 15, 'high', 'medium')) AS size_category
FROM counted
ORDER BY dish_count, id
