WITH sold AS (
    -- include sales
),
items AS (
    -- include items
),
links AS (
    SELECT DISTINCT is_dish, item_id, link.category_id, link.name
    FROM (SELECT is_dish, item_id, unnest(categories) AS link FROM items)
)
SELECT category_id, name, date_trunc('month', ordered_at)::TIMESTAMP AS month, count(*) AS units,
       sum(cost)::BIGINT AS sales, count(DISTINCT order_id) AS order_count
FROM sold LEFT JOIN links USING (is_dish, item_id)
GROUP BY ALL
