WITH links AS (SELECT id AS dish_id, cost, unnest(categories) AS link FROM dishes)
SELECT link.category_id AS id, link.name AS name, count(DISTINCT dish_id) AS dish_count,
       sum(cost) / count(*) AS avg_category_cost
FROM links
GROUP BY 1, 2
HAVING dish_count > 10
   AND sum(cost) * (SELECT count(*) FROM dishes) > (SELECT sum(cost) FROM dishes) * count(*)
