WITH links AS (SELECT id AS dish_id, unnest(categories) AS link FROM dishes)
SELECT link.category_id AS id, link.name AS name, count(*) AS dishes_ordered
FROM links JOIN orders_composition USING (dish_id)
GROUP BY 1, 2
ORDER BY 3 DESC, 1
LIMIT 1
