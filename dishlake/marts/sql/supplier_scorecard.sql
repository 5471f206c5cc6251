WITH items AS (
    -- include items
),
sales AS (
    -- include sales
),
menus AS (
    SELECT id, name, count(*) FILTER (is_dish) AS dish_count,
           count(*) FILTER (NOT is_dish) AS commodity_count,
           sum((items.rating * 100)::BIGINT) / (100 * count(item_id)) AS avg_item_rating
    FROM suppliers LEFT JOIN items ON supplier_id = id
    GROUP BY id, name
),
sold AS (
    SELECT id, count(cost) AS units_sold, coalesce(sum(cost), 0)::BIGINT AS total_sales,
           coalesce(sum(cost) FILTER (ordered_at >= TIMESTAMP '2024-11-30'), 0)::BIGINT
               AS sales_last_month,
           count(DISTINCT user_id) AS customers
    FROM suppliers LEFT JOIN sales ON supplier_id = id
    GROUP BY id
)
SELECT id AS supplier_id, * EXCLUDE (id), rank() OVER (ORDER BY total_sales DESC) AS sales_rank
FROM menus JOIN sold USING (id)
