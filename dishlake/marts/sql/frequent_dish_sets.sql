WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY dish_id) AS n, count(DISTINCT order_id) OVER () AS baskets
    FROM (SELECT DISTINCT order_id, dish_id FROM orders_composition WHERE dish_id IS NOT NULL)
    QUALIFY n >= 10
),
pairs AS (
    SELECT a.order_id, a.baskets, a.dish_id AS dish_a, b.dish_id AS dish_b, a.n * b.n AS chance
    FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.dish_id < b.dish_id
)
SELECT dish_a, dish_b, NULL::BIGINT AS dish_c, count(*) AS order_count,
       count(*) * baskets / chance AS lift
FROM pairs
GROUP BY dish_a, dish_b, baskets, chance
HAVING count(*) >= 10
UNION ALL
SELECT dish_a, dish_b, c.dish_id, count(*), count(*) * pow(c.baskets, 2) / (chance * c.n)
FROM pairs JOIN members AS c ON c.order_id = pairs.order_id AND dish_b < c.dish_id
GROUP BY dish_a, dish_b, c.dish_id, c.baskets, chance, c.n
HAVING count(*) >= 10
